WITH reads AS (
    SELECT DISTINCT v.view_id, v.user_id, a.category_id
    FROM view_events v JOIN articles a ON a.article_id = v.article_id
)
SELECT u.department_id AS reader_department_id, r.category_id,
       CAST(count(*) AS BIGINT) AS reads, CAST(count(DISTINCT r.user_id) AS BIGINT) AS readers
FROM reads r LEFT JOIN newsroom_users u ON u.user_id = r.user_id
GROUP BY 1, 2
