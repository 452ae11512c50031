-- star
, steps AS (SELECT article_sk, action, date_id, process_time FROM fact_audit_log JOIN dim_action USING (action_sk))
SELECT article_id, article_sk,
       arg_min(date_id, (process_time, date_id)) FILTER (WHERE action = 'Draft') AS drafted_date_id,
       arg_min(date_id, (process_time, date_id)) FILTER (WHERE action = 'Submit') AS submitted_date_id,
       arg_min(date_id, (process_time, date_id)) FILTER (WHERE action = 'Review') AS reviewed_date_id,
       arg_min(date_id, (process_time, date_id)) FILTER (WHERE action = 'Approve') AS approved_date_id,
       arg_min(date_id, (process_time, date_id)) FILTER (WHERE action = 'Reject') AS rejected_date_id,
       arg_min(date_id, (process_time, date_id)) FILTER (WHERE action = 'Publish') AS published_date_id,
       count(*) FILTER (WHERE action = 'Submit') AS submissions,
       count(*) FILTER (WHERE action = 'RequestChange') AS change_requests,
       min(process_time) FILTER (WHERE action = 'Publish') - min(process_time) FILTER (WHERE action = 'Submit')
           AS submit_to_publish_sec
FROM dim_article LEFT JOIN steps USING (article_sk) GROUP BY article_id, article_sk
