SELECT file_path, min(event_ts) AS first_event, max(event_ts) AS last_event
FROM json_files LEFT JOIN elements USING (file_path) GROUP BY file_path
