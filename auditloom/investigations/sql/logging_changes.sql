WITH placed AS (
    SELECT recipient_account_id, actor, event_time,
           coalesce(event_name IN ('StopLogging', 'DeleteTrail', 'UpdateTrail', 'PutEventSelectors'), false) AS alters
    FROM calls WHERE recipient_account_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT changes.recipient_account_id, changes.actor, changes.event_time AS changed_at,
       count(other.event_time) AS nearby_calls, min(other.event_time) AS first_call, max(other.event_time) AS last_call
FROM (SELECT DISTINCT * FROM placed WHERE alters) changes
LEFT JOIN (SELECT * FROM placed WHERE NOT alters) other
       ON other.recipient_account_id = changes.recipient_account_id AND other.actor IS NOT DISTINCT FROM changes.actor
      AND other.event_time BETWEEN changes.event_time - INTERVAL 1 HOUR AND changes.event_time + INTERVAL 1 HOUR
GROUP BY ALL
