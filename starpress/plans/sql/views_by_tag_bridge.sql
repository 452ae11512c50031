WITH reads AS (
    SELECT DISTINCT v.view_id, v.article_id
    FROM view_events v JOIN articles a ON a.article_id = v.article_id
), bridge AS (
    SELECT DISTINCT b.article_id, b.tag_id FROM article_tags b JOIN tags t ON t.tag_id = b.tag_id
)
SELECT b.tag_id, t.name AS tag, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT b.article_id) AS BIGINT) AS articles_read
FROM reads r JOIN bridge b ON b.article_id = r.article_id JOIN tags t ON t.tag_id = b.tag_id
GROUP BY b.tag_id, t.name
