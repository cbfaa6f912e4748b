SELECT file_path,
       CASE WHEN document IS NULL THEN 'corrupt'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN NOT list_contains(json_keys(document), 'Records') THEN 'missing_records'
            WHEN NOT is_good THEN 'records_not_list'
            WHEN lacking <> '' THEN 'missing_fields' ELSE 'ok' END AS verdict,
       is_good AS json_valid, record_count
FROM json_files LEFT JOIN (SELECT * FROM elements WHERE record_index = 0) USING (file_path)
