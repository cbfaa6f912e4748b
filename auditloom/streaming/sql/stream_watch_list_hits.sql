SELECT indicator_id, event_time::DATE AS event_date, count(*) AS hit_count, max(event_time) AS last_hit
FROM indicator_hits WHERE indicator_kind IN ('ip', 'access_key') GROUP BY ALL
