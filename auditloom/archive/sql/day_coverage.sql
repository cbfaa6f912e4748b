WITH days AS (
    SELECT log_day, count(*) FILTER (stage = 'processed') AS processed_count,
           count(*) FILTER (stage = 'raw') AS raw_count
    FROM (SELECT DATE '2025-07-05' + unnest(range(34))::INT AS log_day)
    LEFT JOIN trail_files USING (log_day) GROUP BY ALL
)
SELECT log_day,
       CASE WHEN processed_count > 0 THEN 'processed' WHEN raw_count > 0 THEN 'raw_only' ELSE 'missing' END AS status,
       processed_count, raw_count, bool_and(processed_count + raw_count > 0) OVER () AS all_available
FROM days
