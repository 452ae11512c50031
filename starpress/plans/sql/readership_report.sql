-- star
SELECT min(rtrim(d.title, ' ')) AS title, CAST(count(*) AS BIGINT) AS total_views,
       CAST(count(*) FILTER (WHERE f.is_anonymous) AS BIGINT) AS anonymous_views,
       CAST(count(*) FILTER (WHERE NOT f.is_anonymous) AS BIGINT) AS authenticated_views,
       CASE WHEN count(f.view_duration) > 0 THEN CAST(
           (sum(f.view_duration) - sum(f.view_duration) % count(f.view_duration))
           // count(f.view_duration) AS BIGINT) END AS avg_duration_sec
FROM fact_article_view f JOIN dim_article d ON d.article_sk = f.article_sk
GROUP BY lower(rtrim(d.title, ' '))
ORDER BY total_views DESC, title
