SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM departments
UNION ALL SELECT 'security_roles', count(*) FROM security_roles
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'newsroom_users', count(*) FROM newsroom_users
UNION ALL SELECT 'articles', count(*) FROM articles
UNION ALL SELECT 'article_tags', count(*) FROM article_tags
UNION ALL SELECT 'audit_events', count(*) FROM audit_events
UNION ALL SELECT 'view_events', count(*) FROM view_events
UNION ALL SELECT 'notifications', count(*) FROM notifications
UNION ALL SELECT 'user_changes', count(*) FROM user_changes
UNION ALL SELECT 'article_updates', count(*) FROM article_updates
