-- star
, v AS (
    SELECT article_sk, count(*) AS views, count(*) FILTER (WHERE is_anonymous) AS anon,
           sum(view_duration) AS secs
    FROM fact_article_view GROUP BY article_sk
), w AS (
    SELECT article_sk, count(*) AS events, count(*) FILTER (WHERE is_escalated) AS esc
    FROM fact_audit_log GROUP BY article_sk
)
SELECT d.article_id, d.title, CAST(coalesce(v.views, 0) AS BIGINT) AS views,
       CAST(coalesce(v.anon, 0) AS BIGINT) AS anonymous_views,
       CAST(v.secs AS BIGINT) AS view_seconds,
       CAST(coalesce(w.events, 0) AS BIGINT) AS workflow_events,
       CAST(coalesce(w.esc, 0) AS BIGINT) AS escalated_events
FROM v FULL JOIN w ON v.article_sk = w.article_sk
JOIN dim_article d ON d.article_sk = coalesce(v.article_sk, w.article_sk)
