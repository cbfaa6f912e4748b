WITH coded AS (
    SELECT event_source, json_extract_string(record, '$.responseElements.errorCode') AS in_response,
           coalesce(in_response, json_extract_string(record, '$.errorCode')) AS error_code,
           count(*) OVER (PARTITION BY event_source) AS service_events
    FROM elements WHERE is_object
)
SELECT event_source, error_code, count(*) AS error_count, count(*) - count(in_response) AS record_level_count,
       count(*) / max(service_events) AS error_rate
FROM coded WHERE error_code IS NOT NULL GROUP BY ALL
