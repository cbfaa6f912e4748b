SELECT event_time, event_name, event_source, user_name, source_ip_address, user_agent, request_id
FROM calls WHERE source_ip_address = '203.0.113.7' OR user_name = 'amber.heron'
