SELECT log_day, (log_day - event_ts::DATE)::INT AS days_late, count(*) AS event_count,
       count(DISTINCT file_path) AS file_count
FROM elements WHERE is_object GROUP BY ALL
