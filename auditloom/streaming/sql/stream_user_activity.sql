SELECT user_name, count(*) AS total_events, min(event_time) AS first_activity, max(event_time) AS last_activity,
       min(source_ip_address) FILTER (event_time = latest) AS last_ip
FROM (SELECT *, max(event_time) OVER (PARTITION BY user_name) AS latest FROM calls WHERE user_name IS NOT NULL)
GROUP BY ALL
