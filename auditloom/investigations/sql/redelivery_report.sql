SELECT event_id, count(*) AS copies, count(DISTINCT delivered_at) AS deliveries,
       count(DISTINCT (event_version, user_identity, event_time, event_source, event_name, aws_region,
                       source_ip_address, user_agent, request_parameters, response_elements, request_id, event_type,
                       recipient_account_id, shared_event_id, vpc_endpoint_id, event_category, event_id)) AS versions,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM calls WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
