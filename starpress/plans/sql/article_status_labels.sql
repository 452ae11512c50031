SELECT article_id, status,
       CASE status WHEN 0 THEN 'Draft' WHEN 1 THEN 'Submitted' WHEN 2 THEN 'Approved'
            WHEN 3 THEN 'Rejected' WHEN 4 THEN 'ChangesRequested' ELSE 'Unknown' END
           AS status_label,
       published_at IS NOT NULL AS is_published
FROM articles
