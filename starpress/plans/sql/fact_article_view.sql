-- star
SELECT * FROM fact_article_view
