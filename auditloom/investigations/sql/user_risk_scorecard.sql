SELECT *, ((auth_events > 0)::INT + (escalation_events > 0)::INT + (creation_events > 0)::INT
           + (change_events > 0)::INT + (exfiltration_events > 0)::INT) AS templates_hit
FROM (SELECT user_name, count(*) AS total_events, count(*) FILTER (is_auth) AS auth_events,
             count(*) FILTER (is_escalation) AS escalation_events, count(*) FILTER (is_creation) AS creation_events,
             count(*) FILTER (is_change) AS change_events, count(*) FILTER (is_read) AS exfiltration_events
      FROM calls WHERE user_name IS NOT NULL GROUP BY ALL)
