-- star
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL SELECT 'dim_action', count(*) FROM dim_action
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_tag', count(*) FROM dim_tag
UNION ALL SELECT 'dim_article', count(*) FROM dim_article
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_department', count(*) FROM dim_department
UNION ALL SELECT 'fact_audit_log', count(*) FROM fact_audit_log
UNION ALL SELECT 'fact_article_view', count(*) FROM fact_article_view
