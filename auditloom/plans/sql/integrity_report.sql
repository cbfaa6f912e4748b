SELECT *, failed_downloads + failed_decompressions + failed_validations AS issues_found,
       coalesce(100 * decompressed_files / nullif(total_s3_files, 0), 0) AS success_rate,
       CASE WHEN success_rate = 100 THEN 'SUCCESS' WHEN success_rate > 0 THEN 'PARTIAL_SUCCESS'
            ELSE 'FAILURE' END AS status
FROM (SELECT count(*) AS total_s3_files, count(*) FILTER (downloaded) AS downloaded_files,
             count(*) FILTER (decompressed) AS decompressed_files, count(*) FILTER (validated) AS validated_json_files,
             count(*) FILTER (NOT downloaded) AS failed_downloads,
             count(*) FILTER (downloaded AND NOT decompressed) AS failed_decompressions,
             count(*) FILTER (decompressed AND NOT validated) AS failed_validations
      FROM key_stages)
