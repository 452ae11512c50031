SELECT 'action_width' AS rule, action AS value, CAST(count(*) AS BIGINT) AS rows
FROM audit_events WHERE length(rtrim(action, ' ')) > 20 GROUP BY action
UNION ALL SELECT 'department_width', name, count(*) FROM departments
WHERE length(rtrim(name, ' ')) > 30 GROUP BY name
UNION ALL SELECT 'tag_width', name, count(*) FROM tags
WHERE length(rtrim(name, ' ')) > 30 GROUP BY name
UNION ALL SELECT 'category_width', name, count(*) FROM categories
WHERE length(rtrim(name, ' ')) > 30 GROUP BY name
UNION ALL SELECT 'title_width', title, count(*) FROM articles
WHERE length(rtrim(title, ' ')) > 255 GROUP BY title
UNION ALL SELECT 'role_level_range', CAST(security_level AS VARCHAR), count(*) FROM security_roles
WHERE security_level NOT BETWEEN 0 AND 255 GROUP BY security_level
UNION ALL SELECT 'article_level_range', CAST(security_level AS VARCHAR), count(*) FROM articles
WHERE security_level NOT BETWEEN 0 AND 255 GROUP BY security_level
