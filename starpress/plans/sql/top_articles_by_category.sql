WITH per_article AS (
    SELECT a.category_id, v.article_id, count(DISTINCT v.view_id) AS views
    FROM view_events v JOIN articles a ON a.article_id = v.article_id
    GROUP BY a.category_id, v.article_id
), ranked AS (
    SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id
               ORDER BY views DESC, article_id) AS INTEGER) AS rank, article_id,
           CAST(views AS BIGINT) AS views
    FROM per_article
)
SELECT * FROM ranked WHERE rank <= 10
