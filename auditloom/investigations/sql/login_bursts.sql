WITH attempts AS (
    SELECT DISTINCT source_ip_address, event_time, event_id, json_extract_string(response, '$.ConsoleLogin') AS outcome
    FROM calls WHERE event_name = 'ConsoleLogin'
)
SELECT source_ip_address, login_time, count(*) AS failure_count, min(event_time) AS first_failure
FROM (SELECT DISTINCT source_ip_address, event_time AS login_time FROM attempts WHERE outcome = 'Success')
JOIN attempts USING (source_ip_address)
WHERE outcome = 'Failure' AND event_time BETWEEN login_time - INTERVAL 600 SECOND AND login_time
GROUP BY ALL HAVING count(*) >= 5
