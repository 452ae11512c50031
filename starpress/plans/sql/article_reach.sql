WITH staff AS (SELECT user_id, u.department_id, security_level FROM newsroom_users u
               JOIN security_roles USING (role_id) JOIN departments d ON u.department_id = d.department_id
               WHERE security_level BETWEEN 0 AND 255),
cleared AS (SELECT article_id, s.department_id, count(*) AS cleared_staff FROM articles a
            JOIN staff s ON s.security_level >= a.security_level WHERE published_at IS NOT NULL GROUP BY ALL),
seen AS (SELECT v.article_id, s.department_id, count(DISTINCT v.user_id) AS readers FROM view_events v
         JOIN staff s USING (user_id) JOIN articles a ON a.article_id = v.article_id AND s.security_level >= a.security_level
         GROUP BY ALL)
SELECT article_id, department_id, cleared_staff, coalesce(readers, 0) AS readers, coalesce(readers, 0) / cleared_staff AS reach
FROM cleared LEFT JOIN seen USING (article_id, department_id)
