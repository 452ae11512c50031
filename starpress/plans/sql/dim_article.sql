-- star
SELECT article_sk, article_id, title, content, status, security_level FROM dim_article
