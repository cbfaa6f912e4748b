SELECT event_time, event_source, event_name, source_ip_address, user_type
FROM week_calls ORDER BY 1 DESC, 2, 3, 4, 5 LIMIT 1000
