SELECT event_source, event_name, user_arn, count(*) AS event_count,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM calls
WHERE request IN (SELECT request FROM (SELECT DISTINCT request FROM calls), json_tree(request) AS node
                  WHERE node.type = 'VARCHAR' AND json_extract_string(node.value, '$') = 'payroll-vault')
GROUP BY ALL
