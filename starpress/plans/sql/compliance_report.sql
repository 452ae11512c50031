-- star
SELECT u.user_id, d.department_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE f.is_escalated) AS BIGINT) AS escalated_events,
       CAST(count(*) FILTER (WHERE f.is_escalated) AS DOUBLE) / count(*) AS escalation_rate
FROM fact_audit_log f
JOIN dim_user u ON u.user_sk = f.user_sk
JOIN dim_department d ON d.department_sk = f.department_sk
GROUP BY u.user_id, d.department_id
