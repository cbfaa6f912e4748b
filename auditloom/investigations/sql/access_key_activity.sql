SELECT event_time, event_name, event_source, source_ip_address, user_agent, access_key_id, user_type, user_name,
       aws_region, request_parameters
FROM key_calls
