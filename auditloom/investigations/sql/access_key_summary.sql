SELECT count(*) AS total_events, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT event_source) AS unique_services, count(DISTINCT event_name) AS unique_actions,
       count(DISTINCT source_ip_address) AS unique_ips
FROM key_calls
