SELECT event_category, aws_region, count(*) AS event_count,
       count(*) FILTER (starts_with(user_name, 'o''')) AS marked_count
FROM calls WHERE event_time >= TIMESTAMP '2025-07-30' GROUP BY ALL
