-- star
SELECT department_sk, department_id, department, security_level, valid_from, valid_to, is_current, created_by, change_reason FROM dim_department
