WITH codes AS (SELECT unnest(['draft', 'submit', 'review', 'approve', 'publish', 'reject', 'requestchange']) AS name,
                      unnest([0, 1, 1, 2, 2, 3, 4])::SMALLINT AS status),
steps AS (SELECT article_id, event_ts, log_id, status FROM audit_events JOIN codes ON lower(rtrim(action, ' ')) = name
          WHERE article_id IN (SELECT article_id FROM articles) AND year(event_ts) BETWEEN 2020 AND 2030),
days AS (SELECT unnest(generate_series((SELECT min(event_ts)::DATE FROM steps)::TIMESTAMP,
                                       (SELECT max(event_ts)::DATE FROM steps)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day),
daily AS (SELECT article_id, event_ts::DATE AS day, arg_max(status, (event_ts, log_id)) AS status FROM steps GROUP BY ALL),
held AS (SELECT *, lead(day) OVER (PARTITION BY article_id ORDER BY day) AS until FROM daily)
SELECT days.day, status, count(*) AS articles, min(held.day) AS idle_since
FROM days JOIN held ON held.day <= days.day AND (until IS NULL OR days.day < until)
GROUP BY ALL
