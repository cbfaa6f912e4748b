SELECT object_key, size_bytes AS expected_size, octet_length(gz_bytes) AS actual_size,
       CASE WHEN file_path IS NULL THEN 'missing' WHEN actual_size = size_bytes THEN 'ok'
            ELSE 'size_mismatch' END AS verdict
FROM log_keys LEFT JOIN raw_files ON file_path = object_key
