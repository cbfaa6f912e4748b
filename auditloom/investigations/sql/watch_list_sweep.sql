SELECT indicator_id, count(event_time) AS hit_count, count(DISTINCT recipient_account_id) AS account_count,
       min(event_time) AS first_hit, max(event_time) AS last_hit
FROM watch_indicators LEFT JOIN indicator_hits USING (indicator_id) GROUP BY ALL
