-- star
SELECT security_level, CAST(count(*) AS BIGINT) AS reads,
       CAST(count(*) FILTER (WHERE is_anonymous) AS BIGINT) AS anonymous_reads,
       CAST(count(DISTINCT user_sk) FILTER (WHERE user_sk <> -1) AS BIGINT) AS readers
FROM fact_article_view GROUP BY security_level
