WITH audit AS (
    SELECT DISTINCT log_id, action, event_ts, user_id, article_id FROM audit_events
), steps AS (
    SELECT e.*, lower(rtrim(e.action, ' ')) AS k, a.user_id AS author_id
    FROM audit e JOIN articles a ON a.article_id = e.article_id
)
SELECT log_id,
       CASE k WHEN 'submit' THEN 'ArticleSubmitted' WHEN 'approve' THEN 'ArticleApproved'
            WHEN 'reject' THEN 'ArticleRejected' WHEN 'requestchange' THEN 'ChangesRequested'
            WHEN 'publish' THEN 'ArticlePublished' END AS type,
       article_id,
       CAST(CASE WHEN k = 'submit' THEN 10000000000 ELSE author_id END AS BIGINT) AS user_id,
       event_ts
FROM steps WHERE k IN ('submit', 'approve', 'reject', 'requestchange', 'publish')
