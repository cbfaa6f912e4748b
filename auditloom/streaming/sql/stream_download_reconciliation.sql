SELECT object_key,
       CASE WHEN file_path IS NULL THEN 'overdue' WHEN octet_length(gz_bytes) = size_bytes THEN 'ok'
            ELSE 'size_mismatch' END AS status,
       (epoch_us(modified_at) - epoch_us(last_modified)) // 1000000 AS wait_seconds
FROM log_keys LEFT JOIN raw_files
  ON file_path = object_key AND epoch_us(modified_at) - epoch_us(last_modified) BETWEEN 0 AND 86400000000
