SELECT event_source, count(*) FILTER (event_time >= TIMESTAMP '2025-07-25') AS event_count,
       count(*) FILTER (event_time < TIMESTAMP '2025-07-25') AS previous_count,
       event_count / nullif(previous_count, 0) AS change_ratio
FROM calls WHERE event_time >= TIMESTAMP '2025-07-18' AND event_time < TIMESTAMP '2025-08-01' GROUP BY event_source
