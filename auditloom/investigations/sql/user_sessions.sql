WITH named AS (SELECT * FROM calls WHERE user_name <> '' AND event_time IS NOT NULL),
flagged AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time)
                           + INTERVAL 1800 SECOND AS after_pause
    FROM named
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_name ORDER BY event_time) AS session FROM flagged
)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(DISTINCT source_ip_address) AS unique_ips, count(DISTINCT event_name) AS unique_actions
FROM numbered GROUP BY user_name, session
