WITH names AS (SELECT unnest(['Draft', 'Submit', 'Review', 'Approve', 'Reject', 'RequestChange', 'Publish']) AS name),
steps AS (SELECT DISTINCT log_id, event_ts, user_id, article_id, name AS action
          FROM audit_events JOIN names ON lower(rtrim(audit_events.action, ' ')) = lower(name)),
ordered AS (SELECT *, lag(action) OVER (PARTITION BY article_id ORDER BY event_ts, log_id) AS previous_action FROM steps)
SELECT log_id, event_ts, user_id, article_id, action, previous_action
FROM ordered
WHERE coalesce(previous_action, '') || '>' || action NOT IN (
    '>Draft', 'Draft>Submit', 'RequestChange>Submit', 'Submit>Review', 'Review>Approve', 'Review>Reject',
    'Review>RequestChange', 'Approve>Publish')
