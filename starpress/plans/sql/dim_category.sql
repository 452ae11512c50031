-- star
SELECT category_sk, category_id, category, security_level FROM dim_category
