SELECT event_name, count(*) AS call_count, count(DISTINCT source_ip_address) AS unique_ips,
       count(DISTINCT user_name) AS unique_users,
       row_number() OVER (ORDER BY count(*), event_name NULLS LAST) <= 5 AS is_highlight
FROM week_calls GROUP BY event_name HAVING count(*) < 5
