SELECT event_source, count(*) AS event_count, count(DISTINCT event_name) AS unique_events
FROM week_calls GROUP BY ALL ORDER BY event_count DESC, event_source NULLS LAST LIMIT 10
