SELECT recipient_account_id, count(*) AS event_count, count(*) FILTER (event_name = 'ConsoleLogin') AS login_events,
       count(*) FILTER (is_creation OR is_change OR is_escalation) AS changing_events,
       count(DISTINCT source_ip_address) AS unique_ips, min(event_time) AS first_event, max(event_time) AS last_event
FROM calls WHERE user_type = 'Root' GROUP BY ALL
