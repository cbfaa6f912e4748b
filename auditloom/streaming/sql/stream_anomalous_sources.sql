SELECT source_ip_address, event_time::DATE AS event_date, count(*) AS event_count,
       count(DISTINCT aws_region) AS regions_accessed
FROM calls WHERE event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 100 OR count(DISTINCT aws_region) > 2
