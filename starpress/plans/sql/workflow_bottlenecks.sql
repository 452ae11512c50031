-- star
, waits AS (
    SELECT action_sk, process_time - lag(process_time) OVER (
               PARTITION BY article_sk ORDER BY process_time, log_id) AS wait
    FROM fact_audit_log WHERE process_time IS NOT NULL
)
SELECT a.action, CAST(count(*) AS BIGINT) AS steps, avg(w.wait) AS avg_wait_sec,
       CAST(max(w.wait) AS BIGINT) AS max_wait_sec
FROM waits w JOIN dim_action a ON a.action_sk = w.action_sk
WHERE w.wait IS NOT NULL
GROUP BY a.action
