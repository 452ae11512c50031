WITH reads AS (
    SELECT DISTINCT view_id, event_ts, article_id, user_id, duration FROM view_events
)
SELECT CAST(event_ts AS DATE) AS view_date, CAST(count(*) AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS anonymous_views,
       CAST(count(DISTINCT user_id) AS BIGINT) AS readers,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM reads GROUP BY 1
