SELECT file_path, min(file_path) OVER (PARTITION BY document) AS same_as, record_count
FROM json_files WHERE record_count > 0 QUALIFY file_path <> same_as
