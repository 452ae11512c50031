-- star
SELECT 'fact_audit_log' AS fact_name,
       CAST((SELECT count(DISTINCT log_id) FROM audit_events) AS BIGINT) AS source_events,
       CAST((SELECT count(*) FROM fact_audit_log) AS BIGINT) AS fact_rows,
       CAST((SELECT count(DISTINCT log_id) FROM audit_events)
            - (SELECT count(*) FROM fact_audit_log) AS BIGINT) AS dropped,
       CAST((SELECT count(*) FROM (SELECT log_id FROM fact_audit_log GROUP BY log_id
                                   HAVING count(*) > 1)) AS BIGINT) AS duplicate_ids_in_fact
UNION ALL
SELECT 'fact_article_view',
       (SELECT count(DISTINCT view_id) FROM view_events),
       (SELECT count(*) FROM fact_article_view),
       (SELECT count(DISTINCT view_id) FROM view_events) - (SELECT count(*) FROM fact_article_view),
       (SELECT count(*) FROM (SELECT view_id FROM fact_article_view GROUP BY view_id
                              HAVING count(*) > 1))
