-- star
SELECT dd.year, dd.month, c.category, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(f.process_time) AS BIGINT) AS total_process_time_sec,
       CAST(count(*) FILTER (WHERE f.is_escalated) AS BIGINT) AS escalated_events,
       CAST(count(*) FILTER (WHERE f.is_escalated) AS DOUBLE) / count(*) AS escalation_rate,
       CAST(max(f.article_word_count) AS INTEGER) AS max_word_count
FROM fact_audit_log f
JOIN dim_date dd ON dd.date_id = f.date_id
LEFT JOIN dim_category c ON c.category_sk = f.category_sk
GROUP BY dd.year, dd.month, c.category
