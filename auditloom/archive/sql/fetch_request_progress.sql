WITH counts AS (
    SELECT fetch_id, count(object_key) AS listed_files, count(*) FILTER (downloaded) AS downloaded_files,
           count(*) FILTER (decompressed) AS decompressed_files, count(*) FILTER (validated) AS validated_json_files
    FROM checked_requests
    LEFT JOIN requested_folders USING (fetch_id)
    LEFT JOIN key_stages ON starts_with(object_key, folder)
    WHERE status = 'ok' GROUP BY fetch_id
)
SELECT *, coalesce(100 * decompressed_files / nullif(listed_files, 0), 0) AS success_rate,
       CASE WHEN success_rate = 100 THEN 'SUCCESS' WHEN success_rate > 0 THEN 'PARTIAL_SUCCESS'
            ELSE 'FAILURE' END AS status
FROM counts
