SELECT source_ip_address, count(*) AS event_count, count(DISTINCT event_name) AS unique_events,
       count(DISTINCT user_name) AS unique_users, count(DISTINCT aws_region) AS regions_accessed
FROM calls GROUP BY ALL HAVING count(*) > 100 OR count(DISTINCT aws_region) > 2
