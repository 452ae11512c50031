SELECT article_id, status FROM articles
WHERE status IS NOT NULL AND status NOT BETWEEN 0 AND 4
