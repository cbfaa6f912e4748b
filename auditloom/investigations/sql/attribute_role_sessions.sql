WITH issues AS (
    SELECT issued_key AS access_key_id, event_time AS issued_at, user_type AS caller_type,
           coalesce(user_name, role_name) AS caller_name, source_ip_address AS caller_ip,
           json_extract_string(request, '$.roleArn') AS role_arn
    FROM calls WHERE starts_with(event_name, 'AssumeRole') AND issued_key <> ''
),
chosen AS (
    SELECT * FROM issues
    QUALIFY row_number() OVER (PARTITION BY access_key_id
        ORDER BY caller_type IS NOT DISTINCT FROM 'AWSAccount',
                 issued_at, caller_type, caller_name, caller_ip, role_arn) = 1
)
SELECT chosen.*, count(calls.access_key_id) AS event_count, max(event_time) AS last_used
FROM chosen LEFT JOIN calls ON calls.access_key_id = chosen.access_key_id GROUP BY ALL
