WITH named AS (
    SELECT event_name, event_time, recipient_account_id,
           unnest(json_extract_string(CASE event_name WHEN 'RunInstances' THEN response ELSE request END,
                                      '$.instancesSet.items[*].instanceId')) AS instance_id
    FROM calls
    WHERE event_name IN ('RunInstances', 'TerminateInstances') AND error_code IS NULL AND event_time IS NOT NULL
),
launches AS (
    SELECT instance_id, min(recipient_account_id) AS recipient_account_id, min(event_time) AS launched_at
    FROM named WHERE event_name = 'RunInstances' AND instance_id IS NOT NULL GROUP BY ALL
)
SELECT launches.*, min(event_time) AS terminated_at,
       (epoch_us(min(event_time)) - epoch_us(launched_at)) // 1000000 AS lifetime_seconds
FROM launches LEFT JOIN named
  ON named.instance_id = launches.instance_id AND event_name = 'TerminateInstances' AND event_time >= launched_at
GROUP BY launches.instance_id, launches.recipient_account_id, launched_at
