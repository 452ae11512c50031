WITH audit AS (
    SELECT DISTINCT log_id, action, event_ts, user_id, article_id FROM audit_events
), steps AS (
    SELECT e.article_id, e.event_ts, e.log_id,
           CASE lower(rtrim(e.action, ' ')) WHEN 'draft' THEN 'Draft' WHEN 'submit' THEN 'Submit'
                WHEN 'review' THEN 'Review' WHEN 'approve' THEN 'Approve'
                WHEN 'reject' THEN 'Reject' WHEN 'requestchange' THEN 'RequestChange'
                WHEN 'publish' THEN 'Publish' END AS action
    FROM audit e
), last AS (
    SELECT article_id, arg_max(action, (event_ts, log_id)) AS last_action
    FROM steps WHERE action IS NOT NULL GROUP BY article_id
)
SELECT a.article_id, a.status, CAST(CASE l.last_action WHEN 'Draft' THEN 0 WHEN 'Submit' THEN 1
       WHEN 'Review' THEN 1 WHEN 'Approve' THEN 2 WHEN 'Publish' THEN 2 WHEN 'Reject' THEN 3
       WHEN 'RequestChange' THEN 4 END AS SMALLINT) AS implied_status, l.last_action
FROM last l JOIN articles a ON a.article_id = l.article_id
WHERE a.status IS NULL OR a.status <> CAST(CASE l.last_action WHEN 'Draft' THEN 0
      WHEN 'Submit' THEN 1 WHEN 'Review' THEN 1 WHEN 'Approve' THEN 2 WHEN 'Publish' THEN 2
      WHEN 'Reject' THEN 3 WHEN 'RequestChange' THEN 4 END AS SMALLINT)
