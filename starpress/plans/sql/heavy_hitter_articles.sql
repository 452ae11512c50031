WITH per_article AS (
    SELECT article_id, count(DISTINCT view_id) AS views FROM view_events GROUP BY article_id
), total AS (SELECT sum(views) AS n FROM per_article)
SELECT p.article_id, CAST(p.views AS BIGINT) AS views, p.views / t.n AS share
FROM per_article p, total t WHERE p.views >= 0.01 * t.n
