-- star
SELECT * FROM fact_audit_log
