SELECT CASE grouping(event_date, recipient_account_id, event_source)
           WHEN 0 THEN 'service' WHEN 1 THEN 'account' WHEN 3 THEN 'day' ELSE 'all' END AS total_level,
       event_date, recipient_account_id, event_source, count(*) AS event_count, count(error_code) AS error_count,
       count(DISTINCT user_name) AS unique_users
FROM (SELECT *, event_time::DATE AS event_date FROM calls WHERE event_time IS NOT NULL)
GROUP BY ROLLUP (event_date, recipient_account_id, event_source)
