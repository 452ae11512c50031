WITH audit AS (
    SELECT DISTINCT log_id, action, event_ts, user_id, article_id FROM audit_events
), steps AS (
    SELECT e.article_id, lower(rtrim(e.action, ' ')) AS k, a.user_id AS author_id
    FROM audit e JOIN articles a ON a.article_id = e.article_id
), expected AS (
    SELECT article_id,
           CASE k WHEN 'submit' THEN 'ArticleSubmitted' WHEN 'approve' THEN 'ArticleApproved'
                WHEN 'reject' THEN 'ArticleRejected' WHEN 'requestchange' THEN 'ChangesRequested'
                WHEN 'publish' THEN 'ArticlePublished' END AS type,
           CAST(CASE WHEN k = 'submit' THEN 10000000000 ELSE author_id END AS BIGINT) AS user_id,
           count(*) AS n
    FROM steps WHERE k IN ('submit', 'approve', 'reject', 'requestchange', 'publish')
    GROUP BY 1, 2, 3
), recorded AS (
    SELECT article_id, type, user_id, count(*) AS n FROM notifications GROUP BY 1, 2, 3
)
SELECT coalesce(e.article_id, r.article_id) AS article_id, coalesce(e.type, r.type) AS type,
       coalesce(e.user_id, r.user_id) AS user_id, CAST(coalesce(e.n, 0) AS BIGINT) AS expected,
       CAST(coalesce(r.n, 0) AS BIGINT) AS recorded,
       CAST(coalesce(e.n, 0) - coalesce(r.n, 0) AS BIGINT) AS gap
FROM expected e FULL JOIN recorded r
  ON e.article_id = r.article_id AND e.type = r.type AND e.user_id = r.user_id
WHERE coalesce(e.n, 0) <> coalesce(r.n, 0)
