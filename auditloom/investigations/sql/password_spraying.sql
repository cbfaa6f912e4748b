WITH attempts AS (
    SELECT DISTINCT source_ip_address, event_id, make_timestamp(epoch_us(event_time)) AS tried_at,
           tried_at::DATE AS event_date,
           CASE WHEN json_valid(user_identity) THEN user_identity ->> '$.userName' END AS name,
           CASE WHEN json_valid(response_elements) THEN response_elements ->> '$.ConsoleLogin' END AS outcome
    FROM (FROM audit_records UNION ALL BY NAME FROM signin_records)
    WHERE event_name = 'ConsoleLogin' AND event_time IS NOT NULL AND source_ip_address IS NOT NULL
), tried_names AS (
    SELECT source_ip_address, event_date, name, count(*) AS failures, min(tried_at) AS began, max(tried_at) AS ended
    FROM attempts WHERE outcome = 'Failure' AND name <> '' GROUP BY ALL
)
SELECT source_ip_address, event_date, count(*) AS user_count, sum(failures)::BIGINT AS failure_count,
       min(began) AS first_failure, max(ended) AS last_failure,
       count(*) FILTER (EXISTS (
           FROM attempts AS later WHERE outcome = 'Success' AND tried_at > began AND later.name = tried.name
               AND later.source_ip_address = tried.source_ip_address AND later.event_date = tried.event_date
       )) AS entered_users
FROM tried_names AS tried GROUP BY source_ip_address, event_date HAVING user_count >= 5
