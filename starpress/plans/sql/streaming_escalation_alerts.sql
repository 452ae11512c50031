WITH audit AS (
    SELECT DISTINCT log_id, action, event_ts, user_id, article_id FROM audit_events
)
SELECT e.log_id, e.event_ts, e.user_id, e.article_id, rtrim(e.action, ' ') AS action,
       r.security_level AS actor_level, a.security_level AS article_level,
       CAST(a.security_level - r.security_level AS INTEGER) AS shortfall
FROM audit e
JOIN newsroom_users u ON u.user_id = e.user_id
JOIN security_roles r ON r.role_id = u.role_id
JOIN articles a ON a.article_id = e.article_id
WHERE r.security_level < a.security_level
