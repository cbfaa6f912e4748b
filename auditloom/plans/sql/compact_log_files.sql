SELECT account_id, aws_region, trail_files.log_day,
       count(DISTINCT path) FILTER (is_good) AS input_files, count(DISTINCT path) FILTER (NOT is_good) AS skipped_files,
       count(record_index) AS record_count, count(DISTINCT json_extract_string(record, '$.eventID')) AS unique_event_ids
FROM trail_files JOIN json_files ON path = json_files.file_path LEFT JOIN elements ON path = elements.file_path
WHERE stage = 'processed' GROUP BY ALL
