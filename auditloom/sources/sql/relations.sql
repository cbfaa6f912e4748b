-- The relations that the statements in the other sql folders build on.
WITH parsed_records AS (
    SELECT *,
           CASE WHEN json_valid(user_identity) THEN user_identity END AS who,
           CASE WHEN json_valid(request_parameters) THEN request_parameters END AS request,
           CASE WHEN json_valid(response_elements) THEN response_elements END AS response
    FROM audit_records
),
calls AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                      make_timestamp(epoch_us(delivered_at)) AS delivered_at),
           json_extract_string(who, '$.type') AS user_type,
           json_extract_string(who, '$.userName') AS user_name,
           json_extract_string(who, '$.accessKeyId') AS access_key_id,
           json_extract_string(who, '$.arn') AS user_arn,
           json_extract_string(who, '$.accountId') AS caller_account,
           json_extract_string(who, '$.sessionContext.sessionIssuer.userName') AS role_name,
           coalesce(nullif(user_name, ''), nullif(role_name, ''), user_type) AS actor,
           json_extract_string(response, '$.errorCode') AS error_code,
           json_extract_string(response, '$.credentials.accessKeyId') AS issued_key,
           regexp_matches(event_name, 'Login|Auth')
               OR json_extract_string(response, '$.errorCode') IS NOT NULL AS is_auth,
           event_name IN ('AssumeRole', 'AssumeRoleWithSAML', 'AssumeRoleWithWebIdentity', 'AttachUserPolicy',
                          'AttachRolePolicy', 'PutUserPolicy', 'PutRolePolicy') AS is_escalation,
           regexp_matches(event_name, 'Create|Launch|Run') AS is_creation,
           regexp_matches(event_name, 'Update|Modify|Put|Set') AS is_change,
           event_name IN ('GetObject', 'CopyObject', 'DownloadDBLogFilePortion', 'GetQueryResults',
                          'GetQueryExecution') AS is_read
    FROM parsed_records
),
week_calls AS (
    SELECT * FROM calls WHERE event_time >= TIMESTAMP '2025-07-25' AND event_time < TIMESTAMP '2025-08-01'
),
key_calls AS (
    SELECT * FROM week_calls WHERE access_key_id = 'LKEY0000000000000001'
),
role_calls AS (
    SELECT * FROM week_calls
    WHERE contains(user_name, 'deploy_bot') OR contains(role_name, 'deploy_bot') OR contains(user_arn, 'deploy_bot')
),
key_links AS (
    SELECT DISTINCT access_key_id AS caller, issued_key FROM calls
    WHERE starts_with(event_name, 'AssumeRole') AND access_key_id <> '' AND issued_key <> ''
      AND access_key_id <> issued_key
),
indicator_hits AS (
    SELECT indicator_id, indicator_kind, event_time, recipient_account_id
    FROM (SELECT event_time, recipient_account_id,
                 unnest(['ip', 'access_key', 'user_name', 'role_name']) AS kind,
                 unnest([source_ip_address, access_key_id, user_name, role_name]) AS seen
          FROM calls WHERE event_time IS NOT NULL)
    JOIN watch_indicators ON indicator_kind = kind AND indicator_text = seen
    WHERE seen <> '' AND coalesce(epoch_us(event_time) >= epoch_us(valid_from), true)
      AND coalesce(epoch_us(event_time) < epoch_us(valid_to), true)
),
log_keys AS (
    SELECT * FROM store_listing WHERE contains(object_key, '/Trail/') AND ends_with(object_key, '.gz')
),
json_files AS (
    SELECT *,
           coalesce(json_type(document) = 'OBJECT' AND json_type(document, '$.Records') = 'ARRAY', false) AS is_good,
           CASE WHEN is_good THEN json_array_length(document, '$.Records')::BIGINT END AS record_count
    FROM (SELECT file_path, strlen(json_text) AS size_bytes,
                 CASE WHEN json_valid(json_text) THEN json_text END AS document,
                 regexp_replace(file_path, '\.json$', '.gz') AS object_key,
                 try_strptime(regexp_extract(file_path, '(?:^|/)(\d{4}/\d\d?/\d\d?)/[^/]*$', 1),
                              '%Y/%m/%d')::DATE AS log_day
          FROM processed_files WHERE ends_with(file_path, '.json'))
),
elements AS (
    SELECT *, coalesce(json_type(record) = 'OBJECT', false) AS is_object,
           json_extract_string(record, '$.eventSource') AS event_source,
           json_extract_string(record, '$.eventName') AS event_name,
           json_extract_string(record, '$.sourceIPAddress') AS source_ip_address,
           json_extract_string(record, '$.eventTime') AS time_text,
           CASE WHEN regexp_full_match(time_text,
                    '(?i)\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(upper(time_text) AS TIMESTAMPTZ))) END AS event_ts,
           array_to_string([k FOR k IN ['eventVersion', 'eventTime', 'eventSource', 'eventName']
                            IF NOT coalesce(list_contains(json_keys(record), k), false)], ',') AS lacking
    FROM (SELECT file_path, log_day, unnest(range(record_count))::INT AS record_index,
                 unnest(json_extract(document, '$.Records[*]')) AS record
          FROM json_files WHERE is_good)
),
record_fields AS (
    SELECT file_path, log_day, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS value_type
    FROM elements WHERE is_object
),
key_stages AS (
    SELECT log_keys.object_key, log_keys.size_bytes,
           raw_files.file_path IS NOT NULL AS downloaded,
           json_files.file_path IS NOT NULL AS decompressed,
           coalesce(is_good, false) AS validated
    FROM log_keys
    LEFT JOIN raw_files ON raw_files.file_path = log_keys.object_key
    LEFT JOIN json_files ON json_files.object_key = log_keys.object_key
),
checked_requests AS (
    SELECT fetch_id, key_prefix, string_split(bucket_arn, ':::')[-1] AS bucket_name,
           [CASE WHEN regexp_full_match(d, '\d{4}(-\d\d-|/\d\d/)\d\d') THEN TRY_CAST(replace(d, '/', '-') AS DATE) END
            FOR d IN [start_date, coalesce(nullif(end_date, ''), start_date)]] AS bounds,
           CASE WHEN bounds[1] IS NULL OR bounds[2] IS NULL THEN 'bad_date'
                WHEN bucket_name <> 'audit-archive-example' THEN 'unknown_bucket' ELSE 'ok' END AS status
    FROM fetch_requests
),
requested_folders AS (
    SELECT fetch_id,
           key_prefix || strftime(unnest(generate_series(bounds[1], bounds[2], INTERVAL 1 DAY)), '/%Y/%m/%d') AS folder
    FROM checked_requests WHERE status = 'ok'
),
trail_files AS (
    SELECT stage, path, size_bytes, split_part(path, '/', 2) AS account_id, split_part(path, '/', 4) AS aws_region,
           try_strptime(array_to_string(string_split(path, '/')[5:7], '/'), '%Y/%m/%d')::DATE AS log_day
    FROM (SELECT 'store' AS stage, object_key AS path, size_bytes FROM store_listing WHERE ends_with(object_key, '.gz')
          UNION ALL SELECT 'raw', file_path, NULL FROM raw_files WHERE ends_with(file_path, '.gz')
          UNION ALL SELECT 'processed', file_path, NULL FROM processed_files WHERE ends_with(file_path, '.json'))
    WHERE regexp_full_match(path, 'AWSLogs/[^/]*/Trail/[^/]*/\d{4}/\d\d/\d\d/[^/]*') AND log_day IS NOT NULL
)
