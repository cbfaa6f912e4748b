SELECT access_key_id, last_used, woke_at,
       ((epoch_us(woke_at) - epoch_us(last_used)) // 86400000000)::INT AS idle_days, source_ip_address
FROM (SELECT access_key_id, event_time AS woke_at, min(source_ip_address) AS source_ip_address,
             lag(event_time) OVER (PARTITION BY access_key_id ORDER BY event_time) AS last_used
      FROM calls WHERE access_key_id <> '' AND event_time IS NOT NULL GROUP BY access_key_id, event_time)
WHERE woke_at >= last_used + INTERVAL 14 DAY
