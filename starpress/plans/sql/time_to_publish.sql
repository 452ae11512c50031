WITH audit AS (
    SELECT DISTINCT log_id, action, event_ts, user_id, article_id FROM audit_events
), pubs AS (
    SELECT article_id, min(event_ts) AS first_publish_ts, count(*) AS n
    FROM audit WHERE lower(rtrim(action, ' ')) = 'publish' GROUP BY article_id
)
SELECT a.article_id, a.created_at, p.first_publish_ts,
       CAST(epoch(date_trunc('second', p.first_publish_ts))
            - epoch(date_trunc('second', a.created_at)) AS BIGINT) AS seconds_to_publish,
       CAST(p.n AS BIGINT) AS publish_events
FROM pubs p JOIN articles a ON a.article_id = p.article_id
