SELECT event_source, count(*) AS event_count, (SELECT count(*) FROM elements) AS total_events
FROM elements GROUP BY event_source ORDER BY event_count DESC, event_source NULLS LAST LIMIT 10
