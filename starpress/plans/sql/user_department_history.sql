WITH changes AS (
    SELECT DISTINCT c.change_id, c.user_id, c.department_id, c.changed_at
    FROM user_changes c JOIN newsroom_users u ON u.user_id = c.user_id
), per_instant AS (
    SELECT user_id, changed_at, min(department_id) AS department_id
    FROM changes GROUP BY user_id, changed_at HAVING count(DISTINCT department_id) = 1
), seq AS (
    SELECT user_id, department_id, CAST(NULL AS TIMESTAMP) AS ts_from, 0 AS src FROM newsroom_users
    UNION ALL SELECT user_id, department_id, changed_at, 1 FROM per_instant
), marked AS (
    SELECT *, lag(department_id) OVER (PARTITION BY user_id ORDER BY ts_from NULLS FIRST, src) AS prev
    FROM seq
), kept AS (
    SELECT * FROM marked WHERE src = 0 OR department_id IS DISTINCT FROM prev
)
SELECT user_id, department_id, ts_from AS valid_from,
       lead(ts_from) OVER (PARTITION BY user_id ORDER BY ts_from NULLS FIRST, src) AS valid_to
FROM kept
