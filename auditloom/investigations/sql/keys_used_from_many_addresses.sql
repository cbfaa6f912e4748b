SELECT access_key_id, date_trunc('hour', event_time) AS hour_start, count(DISTINCT source_ip_address) AS unique_ips,
       count(DISTINCT aws_region) AS unique_regions, count(*) AS event_count
FROM calls WHERE access_key_id <> '' AND event_time IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT source_ip_address) >= 2
