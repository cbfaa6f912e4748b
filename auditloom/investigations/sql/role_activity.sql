SELECT event_time, event_name, event_source, source_ip_address, user_agent, user_type, user_name, role_name,
       user_arn, aws_region, request_parameters
FROM role_calls
