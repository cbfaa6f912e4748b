SELECT 'failed_logins' AS template_name, 'security' AS category, count(*) AS row_count FROM week_calls WHERE is_auth
UNION ALL SELECT 'privilege_escalation', 'security', count(*) FROM week_calls WHERE is_escalation
UNION ALL SELECT 'unusual_api_calls', 'security', count(*)
          FROM (SELECT event_name FROM week_calls GROUP BY event_name HAVING count(*) < 5)
UNION ALL SELECT 'resource_creation', 'operations', count(*) FROM week_calls WHERE is_creation
UNION ALL SELECT 'service_usage', 'operations', count(*) FROM (SELECT DISTINCT event_source FROM week_calls)
UNION ALL SELECT 'configuration_changes', 'operations', count(*) FROM week_calls WHERE is_change
UNION ALL SELECT 'timeline_reconstruction', 'incident_response', count(*)
          FROM week_calls WHERE source_ip_address = '203.0.113.7' OR user_name = 'amber.heron'
UNION ALL SELECT 'user_activity', 'incident_response', count(user_name)
          FROM (SELECT DISTINCT user_name, user_type FROM week_calls)
UNION ALL SELECT 'anomalous_behavior', 'threat_hunting', count(*)
          FROM (SELECT source_ip_address FROM week_calls GROUP BY source_ip_address
                HAVING count(*) > 100 OR count(DISTINCT aws_region) > 2)
UNION ALL SELECT 'data_exfiltration', 'threat_hunting', count(*) FROM week_calls WHERE is_read
