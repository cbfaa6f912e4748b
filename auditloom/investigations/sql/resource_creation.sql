SELECT event_time, event_name, event_source, user_name, aws_region, request_parameters
FROM calls WHERE is_creation
