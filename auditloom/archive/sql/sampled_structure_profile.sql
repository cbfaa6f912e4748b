WITH sampled AS (SELECT * FROM json_files ORDER BY file_path LIMIT 5),
inspected AS (SELECT * FROM elements SEMI JOIN sampled USING (file_path) WHERE record_index < 10 AND is_object)
SELECT 'summary' AS section_name,
       unnest(['sample_files', 'sample_records', 'inspected_records', 'estimated_total_events']) AS item_name,
       unnest([files, records, (SELECT count(*) FROM inspected),
               records * (SELECT count(*) FROM json_files) // files]) AS amount
FROM (SELECT count(*) AS files, sum(record_count)::BIGINT AS records FROM sampled) WHERE records > 0
UNION ALL
(SELECT 'field', field_name, count(*) FROM (SELECT unnest(json_keys(record)) AS field_name FROM inspected)
 GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
(SELECT 'source', event_source, count(*) FROM inspected WHERE event_source IS NOT NULL
 GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 5)
