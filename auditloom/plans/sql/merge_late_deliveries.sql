SELECT event_id, event_time, event_name, user_agent, response_elements, delivered_at,
       min(delivered_at) OVER (PARTITION BY event_id) AS first_delivered_at
FROM calls WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY delivered_at DESC, event_time, event_name, user_agent, response_elements) = 1
