SELECT user_name, user_type, count(*) AS total_events, count(DISTINCT event_name) AS unique_events,
       count(DISTINCT source_ip_address) AS unique_ips,
       min(event_time) AS first_activity, max(event_time) AS last_activity
FROM calls WHERE user_name IS NOT NULL GROUP BY ALL
