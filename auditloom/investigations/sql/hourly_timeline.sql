SELECT event_time::DATE AS event_date, hour(event_time) AS event_hour, strftime(event_time, '%H:00') AS hour_label,
       count(*) AS event_count, count(DISTINCT event_source) AS unique_services
FROM week_calls GROUP BY ALL
