-- star
SELECT * FROM fact_article_view WHERE date_id BETWEEN 20240601 AND 20240630
