-- star
SELECT user_sk, user_id, first_name, last_name, email, security_level, valid_from, valid_to, is_current, created_by, change_reason FROM dim_user
