SELECT user_name, escalation_time, count(*) AS read_count, min(event_time) AS first_read, max(event_time) AS last_read
FROM (SELECT DISTINCT user_name, event_time AS escalation_time FROM calls WHERE is_escalation AND user_name <> '')
JOIN calls USING (user_name)
WHERE is_read AND event_time > escalation_time AND event_time <= escalation_time + INTERVAL 3600 SECOND
GROUP BY ALL
