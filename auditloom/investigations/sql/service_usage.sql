SELECT event_source, count(*) AS event_count, count(DISTINCT event_name) AS unique_events,
       count(DISTINCT user_name) AS unique_users, min(event_time) AS first_event, max(event_time) AS last_event
FROM calls GROUP BY ALL
