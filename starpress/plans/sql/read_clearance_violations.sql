WITH reads AS (
    SELECT DISTINCT view_id, article_id, user_id FROM view_events WHERE user_id IS NOT NULL
)
SELECT a.article_id, a.security_level AS required_level,
       CAST(count(*) AS BIGINT) AS violating_reads,
       CAST(count(DISTINCT v.user_id) AS BIGINT) AS violating_readers
FROM reads v
JOIN newsroom_users u ON u.user_id = v.user_id
JOIN security_roles r ON r.role_id = u.role_id
JOIN articles a ON a.article_id = v.article_id
WHERE r.security_level < a.security_level
GROUP BY a.article_id, a.security_level
