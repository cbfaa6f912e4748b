SELECT event_time, event_name, event_source, user_name, source_ip_address, request_parameters
FROM calls WHERE is_change
