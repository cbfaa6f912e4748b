SELECT event_time, source_ip_address, user_agent, user_type, user_name, event_name, error_code
FROM calls WHERE is_auth
