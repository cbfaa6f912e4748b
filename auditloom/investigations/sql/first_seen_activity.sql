WITH items AS (
    SELECT user_name, event_time, unnest(['source_ip', 'region', 'action']) AS item_kind,
           unnest([source_ip_address, aws_region, event_name]) AS item_name
    FROM calls WHERE user_name <> '' AND event_time < TIMESTAMP '2025-08-01'
),
history AS (SELECT * FROM items WHERE event_time < TIMESTAMP '2025-07-25')
SELECT user_name, item_kind, item_name, min(event_time) AS first_seen, count(*) AS event_count
FROM items ANTI JOIN history USING (user_name, item_kind, item_name)
WHERE event_time >= TIMESTAMP '2025-07-25' AND item_name IS NOT NULL AND user_name IN (SELECT user_name FROM history)
GROUP BY ALL
