SELECT event_id, rule_name, delivered_at AS alerted_at, event_time
FROM (SELECT *, 'privilege_escalation' AS rule_name FROM calls WHERE is_escalation
      UNION ALL SELECT *, 'data_exfiltration' FROM calls WHERE is_read
      UNION ALL SELECT *, 'refused_call' FROM calls WHERE error_code IS NOT NULL)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, rule_name ORDER BY delivered_at, event_time NULLS LAST) = 1
