-- Dimensions and facts of the star, as common table expressions.
-- Surrogate keys are numbered in natural-key order, as the Spark loads number them.
action_seen AS (
    SELECT lower(rtrim(action, ' ')) AS action_key, min(rtrim(action, ' ')) AS seen
    FROM audit_events GROUP BY 1
),
action_named AS (
    SELECT action_key,
           CASE action_key WHEN 'draft' THEN 'Draft' WHEN 'submit' THEN 'Submit'
                WHEN 'review' THEN 'Review' WHEN 'approve' THEN 'Approve'
                WHEN 'reject' THEN 'Reject' WHEN 'requestchange' THEN 'RequestChange'
                WHEN 'publish' THEN 'Publish' ELSE seen END AS action
    FROM action_seen
),
dim_action AS (
    SELECT row_number() OVER (ORDER BY action_key) AS action_sk, action,
           CAST(CASE action WHEN 'Draft' THEN 1 WHEN 'Submit' THEN 1 WHEN 'Review' THEN 3
                WHEN 'Approve' THEN 3 WHEN 'Reject' THEN 3 WHEN 'RequestChange' THEN 3
                WHEN 'Publish' THEN 8 ELSE 1 END AS SMALLINT) AS security_level,
           action_key
    FROM action_named WHERE length(action) <= 20
),
dim_category AS (
    SELECT row_number() OVER (ORDER BY category_id) AS category_sk, category_id,
           name AS category, CAST(1 AS SMALLINT) AS security_level
    FROM categories WHERE length(rtrim(name, ' ')) <= 30
),
dim_tag AS (
    SELECT row_number() OVER (ORDER BY tag_id) AS tag_sk, tag_id, name AS tag,
           CAST(1 AS SMALLINT) AS security_level
    FROM tags WHERE length(rtrim(name, ' ')) <= 30
),
dim_article AS (
    SELECT row_number() OVER (ORDER BY article_id) AS article_sk, article_id, title, content,
           status, security_level
    FROM articles
    WHERE length(rtrim(title, ' ')) <= 255 AND status BETWEEN 0 AND 4
      AND security_level BETWEEN 0 AND 255
),
dim_user AS (
    SELECT row_number() OVER (ORDER BY u.user_id) AS user_sk, u.user_id, u.first_name,
           u.last_name, u.email, CAST(r.security_level AS SMALLINT) AS security_level,
           TIMESTAMP '2024-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
           TRUE AS is_current, 'ETL_Initial_Load' AS created_by, 'Initial load' AS change_reason
    FROM newsroom_users u JOIN security_roles r ON r.role_id = u.role_id
    WHERE r.security_level BETWEEN 0 AND 255
    UNION ALL
    SELECT -1, -1, 'Anonymous', 'Viewer', 'N/A', CAST(0 AS SMALLINT),
           TIMESTAMP '2000-01-01 00:00:00', CAST(NULL AS TIMESTAMP), TRUE, 'ETL_Initial_Load',
           'Unknown member sentinel'
),
dim_department AS (
    SELECT row_number() OVER (ORDER BY department_id) AS department_sk, department_id,
           name AS department, CAST(1 AS SMALLINT) AS security_level,
           TIMESTAMP '2024-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
           TRUE AS is_current, 'ETL_Initial_Load' AS created_by, 'Initial load' AS change_reason
    FROM departments WHERE length(rtrim(name, ' ')) <= 30
    UNION ALL
    SELECT -1, -1, 'Unknown', CAST(0 AS SMALLINT), TIMESTAMP '2000-01-01 00:00:00',
           CAST(NULL AS TIMESTAMP), TRUE, 'ETL_Initial_Load', 'Unknown member sentinel'
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, year(d) AS year,
           month(d) AS month, day(d) AS day, CAST(strftime(d, '%V') AS INTEGER) AS week,
           strftime(d, '%B') AS month_name, strftime(d, '%A') AS week_name,
           quarter(d) AS quarter
    FROM (SELECT CAST(range AS DATE) AS d
          FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY))
),
audit AS (
    SELECT DISTINCT log_id, action, event_ts, user_id, article_id FROM audit_events
),
reads AS (
    SELECT DISTINCT view_id, event_ts, article_id, user_id, duration FROM view_events
),
article_keys AS (
    SELECT a.article_id, d.article_sk, d.security_level AS article_level, a.created_at,
           c.category_sk, t.tag_sk,
           CAST(length(rtrim(a.content, ' ')) - length(replace(a.content, ' ', '')) + 1
                AS INTEGER) AS word_count
    FROM articles a JOIN dim_article d ON d.article_id = a.article_id
    LEFT JOIN dim_category c ON c.category_id = a.category_id
    LEFT JOIN dim_tag t ON t.tag_id = a.tag_id
),
actor_keys AS (
    SELECT u.user_id, du.user_sk, du.security_level AS user_level, dd.department_sk
    FROM newsroom_users u
    JOIN dim_user du ON du.user_id = u.user_id AND du.is_current AND du.user_sk <> -1
    JOIN dim_department dd ON dd.department_id = u.department_id AND dd.is_current
         AND dd.department_sk <> -1
),
fact_audit_log AS (
    SELECT e.log_id, ac.user_sk, ak.article_sk, da.action_sk, ak.category_sk, ak.tag_sk,
           ac.department_sk,
           CAST(year(e.event_ts) * 10000 + month(e.event_ts) * 100 + day(e.event_ts)
                AS INTEGER) AS date_id,
           CAST(epoch(date_trunc('second', e.event_ts))
                - epoch(date_trunc('second', ak.created_at)) AS BIGINT) AS process_time,
           ac.user_level < ak.article_level AS is_escalated,
           ak.word_count AS article_word_count
    FROM audit e
    JOIN article_keys ak ON ak.article_id = e.article_id
    JOIN actor_keys ac ON ac.user_id = e.user_id
    JOIN dim_action da ON da.action_key = lower(rtrim(e.action, ' '))
    WHERE e.event_ts >= TIMESTAMP '2020-01-01 00:00:00'
      AND e.event_ts < TIMESTAMP '2031-01-01 00:00:00'
),
reader_keys AS (
    SELECT u.user_id, du.user_sk, dd.department_sk,
           CAST(CASE WHEN r.security_level BETWEEN 0 AND 255 THEN r.security_level ELSE 0 END
                AS SMALLINT) AS reader_level
    FROM newsroom_users u
    LEFT JOIN security_roles r ON r.role_id = u.role_id
    LEFT JOIN dim_user du ON du.user_id = u.user_id AND du.is_current AND du.user_sk <> -1
    LEFT JOIN dim_department dd ON dd.department_id = u.department_id AND dd.is_current
         AND dd.department_sk <> -1
),
fact_article_view AS (
    SELECT v.view_id,
           CASE WHEN v.user_id IS NULL THEN -1 ELSE coalesce(rk.user_sk, -1) END AS user_sk,
           da.article_sk,
           CASE WHEN v.user_id IS NULL THEN -1 ELSE coalesce(rk.department_sk, -1) END
               AS department_sk,
           CAST(year(v.event_ts) * 10000 + month(v.event_ts) * 100 + day(v.event_ts)
                AS INTEGER) AS date_id,
           v.duration AS view_duration, v.user_id IS NULL AS is_anonymous,
           CAST(CASE WHEN v.user_id IS NULL THEN 0 ELSE coalesce(rk.reader_level, 0) END
                AS SMALLINT) AS security_level
    FROM reads v
    JOIN dim_article da ON da.article_id = v.article_id
    LEFT JOIN reader_keys rk ON rk.user_id = v.user_id
    WHERE v.event_ts >= TIMESTAMP '2020-01-01 00:00:00'
      AND v.event_ts < TIMESTAMP '2031-01-01 00:00:00'
)
