-- star
SELECT dd.week_name, CAST(count(*) AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE f.is_anonymous) AS BIGINT) AS anonymous_views,
       CASE WHEN count(f.view_duration) > 0 THEN CAST(
           (sum(f.view_duration) - sum(f.view_duration) % count(f.view_duration))
           // count(f.view_duration) AS BIGINT) END AS avg_duration_sec
FROM fact_article_view f JOIN dim_date dd ON dd.date_id = f.date_id
GROUP BY dd.week_name
