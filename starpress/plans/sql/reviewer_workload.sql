WITH audit AS (
    SELECT DISTINCT log_id, action, event_ts, user_id, article_id FROM audit_events
)
SELECT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS actions, CAST(count(DISTINCT article_id) AS BIGINT) AS articles,
       CAST(count(*) FILTER (WHERE lower(rtrim(action, ' ')) = 'review') AS BIGINT) AS reviews
FROM audit GROUP BY 1, 2
