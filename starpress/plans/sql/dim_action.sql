-- star
SELECT action_sk, action, security_level FROM dim_action
