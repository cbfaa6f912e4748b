SELECT recipient_account_id, actor, date_trunc('hour', event_time) AS hour_start, count(*) AS refused_calls,
       count(DISTINCT event_name) AS refused_actions, count(DISTINCT event_source) AS refused_services
FROM calls WHERE event_time IS NOT NULL AND error_code IS NOT NULL GROUP BY ALL HAVING refused_actions >= 5
