-- star
SELECT tag_sk, tag_id, tag, security_level FROM dim_tag
