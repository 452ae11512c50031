WITH reads AS (
    SELECT DISTINCT view_id, event_ts, article_id, user_id, duration FROM view_events
)
SELECT article_id, date_trunc('hour', event_ts) AS hour_start, CAST(count(*) AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS anonymous_views,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM reads GROUP BY 1, 2
