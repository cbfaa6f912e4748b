SELECT count(*) AS total_events, count(DISTINCT event_source) AS unique_services,
       count(DISTINCT event_name) AS unique_events, count(DISTINCT source_ip_address) AS unique_ips,
       min(event_time) AS earliest_event, max(event_time) AS latest_event
FROM week_calls
