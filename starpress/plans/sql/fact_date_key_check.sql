SELECT DISTINCT 'audit_events' AS log_name, log_id AS event_id, event_ts,
       CAST(year(event_ts) * 10000 + month(event_ts) * 100 + day(event_ts) AS INTEGER) AS date_id
FROM audit_events
WHERE event_ts < TIMESTAMP '2020-01-01 00:00:00' OR event_ts >= TIMESTAMP '2031-01-01 00:00:00'
UNION ALL
SELECT DISTINCT 'view_events', view_id, event_ts,
       CAST(year(event_ts) * 10000 + month(event_ts) * 100 + day(event_ts) AS INTEGER)
FROM view_events
WHERE event_ts < TIMESTAMP '2020-01-01 00:00:00' OR event_ts >= TIMESTAMP '2031-01-01 00:00:00'
