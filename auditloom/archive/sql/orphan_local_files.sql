SELECT * FROM (
    SELECT 'raw' AS folder_name, file_path, file_path AS expected_key, octet_length(gz_bytes) AS size_bytes
    FROM raw_files
    UNION ALL
    SELECT 'processed', file_path,
           CASE WHEN ends_with(file_path, '.json') THEN regexp_replace(file_path, '\.json$', '.gz') END,
           strlen(json_text)
    FROM processed_files
) ANTI JOIN store_listing ON object_key = expected_key
