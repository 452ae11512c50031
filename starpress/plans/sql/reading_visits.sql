WITH reads AS (SELECT DISTINCT view_id, user_id, event_ts, article_id, duration FROM view_events WHERE user_id IS NOT NULL),
marked AS (SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
           FROM reads WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, view_id)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_ts, view_id) AS visit FROM marked)
SELECT user_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS reads,
       count(DISTINCT article_id) AS articles, sum(duration)::BIGINT AS read_seconds
FROM numbered GROUP BY user_id, visit
