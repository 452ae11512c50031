SELECT lower(rtrim(email, ' ')) AS email_key, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       min(user_id) AS first_user_id
FROM newsroom_users GROUP BY 1 HAVING count(DISTINCT user_id) > 1
