WITH cells AS (
    SELECT record, event_time, source_ip_address,
           unnest(['event_name', 'event_source', 'aws_region', 'source_ip_address', 'user_agent',
                   'request_parameters']) AS field_name,
           unnest([event_name, event_source, aws_region, source_ip_address, user_agent, request_parameters]) AS cell
    FROM (SELECT *, row_number() OVER () AS record FROM calls)
),
matches AS (
    SELECT DISTINCT rule_name, record, event_time, source_ip_address
    FROM cells JOIN hunt_rules USING (field_name)
    WHERE match_text <> '' AND CASE match_kind WHEN 'equals' THEN cell = match_text
                                               WHEN 'contains' THEN contains(cell, match_text) END
)
SELECT rule_name, count(record) AS event_count, count(DISTINCT source_ip_address) AS unique_ips,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT DISTINCT rule_name FROM hunt_rules) LEFT JOIN matches USING (rule_name) GROUP BY ALL
