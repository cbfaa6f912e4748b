SELECT event_time, event_name, user_type, user_name, source_ip_address, request_parameters
FROM calls WHERE is_escalation
