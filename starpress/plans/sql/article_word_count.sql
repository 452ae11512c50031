SELECT article_id,
       CAST(length(rtrim(content, ' ')) - length(replace(content, ' ', '')) + 1 AS INTEGER)
           AS word_count
FROM articles
