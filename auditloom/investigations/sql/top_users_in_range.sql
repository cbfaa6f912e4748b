SELECT user_type, user_name, coalesce(nullif(user_name, ''), 'N/A') AS display_name,
       count(*) AS activity_count, count(DISTINCT event_name) AS unique_actions
FROM week_calls WHERE user_type IS NOT NULL
GROUP BY ALL ORDER BY activity_count DESC, user_type, user_name NULLS LAST LIMIT 10
