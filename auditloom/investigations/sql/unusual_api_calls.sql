SELECT event_name, count(*) AS call_count, count(DISTINCT source_ip_address) AS unique_ips,
       count(DISTINCT user_name) AS unique_users
FROM calls GROUP BY ALL HAVING count(*) < 5
