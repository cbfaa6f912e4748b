WITH week AS (SELECT * FROM elements WHERE event_ts::DATE BETWEEN DATE '2025-07-25' AND DATE '2025-07-31')
SELECT 'overview' AS section_name,
       unnest(['total_events', 'unique_services', 'unique_events', 'unique_ips']) AS item_name,
       unnest([count(*), count(DISTINCT event_source), count(DISTINCT event_name),
               count(DISTINCT source_ip_address)]) AS amount
FROM week
UNION ALL (SELECT 'service', event_source, count(*) FROM week GROUP BY ALL ORDER BY 3 DESC, 2 NULLS LAST LIMIT 10)
UNION ALL SELECT 'unusual_call', event_name, count(*) FROM week GROUP BY ALL HAVING count(*) < 5
UNION ALL SELECT 'hour', strftime(event_ts, '%Y-%m-%d %H:00'), count(*) FROM week GROUP BY ALL
UNION ALL SELECT 'available', day::VARCHAR, (day IN (SELECT log_day FROM trail_files WHERE stage <> 'store'))::BIGINT
          FROM (SELECT DATE '2025-07-25' + unnest(range(7))::INT AS day)
