SELECT file_path, record_index,
       CASE WHEN NOT is_object THEN 'not_object' WHEN lacking <> '' THEN 'missing_fields' ELSE 'bad_time' END AS reason,
       CASE WHEN is_object THEN nullif(lacking, '') END AS missing_keys
FROM elements WHERE NOT is_object OR lacking <> '' OR event_ts IS NULL
