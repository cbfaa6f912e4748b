(SELECT 'action' AS section_name, event_name AS item_name, count(*) AS event_count
 FROM role_calls WHERE event_name IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'source_ip', source_ip_address, count(*) FROM role_calls WHERE source_ip_address IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'user_type', user_type, count(*) FROM role_calls WHERE user_type IS NOT NULL GROUP BY ALL
