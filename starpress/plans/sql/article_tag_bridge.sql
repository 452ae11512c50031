-- star
SELECT p.article_id, p.tag_id, d.article_sk, t.tag_sk,
       coalesce(p.tag_id = a.tag_id, FALSE) AS is_primary
FROM (SELECT DISTINCT article_id, tag_id FROM article_tags) p
JOIN dim_article d ON d.article_id = p.article_id
JOIN dim_tag t ON t.tag_id = p.tag_id
LEFT JOIN articles a ON a.article_id = p.article_id
