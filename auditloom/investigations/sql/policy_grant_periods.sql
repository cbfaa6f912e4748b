WITH switches AS (
    SELECT DISTINCT recipient_account_id, json_extract_string(request, '$.userName') AS target_user,
           json_extract_string(request, '$.policyArn') AS policy_arn, event_time, event_name
    FROM calls WHERE event_name IN ('AttachUserPolicy', 'DetachUserPolicy') AND error_code IS NULL
),
changes AS (
    SELECT * FROM switches
    WHERE event_time IS NOT NULL AND recipient_account_id || target_user || policy_arn IS NOT NULL
    QUALIFY event_name <> lag(event_name, 1, 'DetachUserPolicy')
        OVER (PARTITION BY recipient_account_id, target_user, policy_arn ORDER BY event_time, event_name)
)
SELECT recipient_account_id, target_user, policy_arn, event_time AS granted_at,
       lead(event_time) OVER (PARTITION BY recipient_account_id, target_user, policy_arn
                              ORDER BY event_time, event_name) AS revoked_at
FROM changes QUALIFY event_name = 'AttachUserPolicy'
