SELECT date_trunc('hour', event_time) AS hour_start, count(*) FILTER (NOT is_late) AS event_count,
       count(DISTINCT event_source) FILTER (NOT is_late) AS unique_services, count(*) FILTER (is_late) AS late_count
FROM (SELECT *, delivered_at > event_time + INTERVAL 24 HOUR AS is_late FROM calls WHERE event_time IS NOT NULL)
GROUP BY ALL
