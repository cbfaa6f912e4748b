SELECT file_path, sha256(gz_bytes) AS sha256,
       CASE WHEN object_key IS NULL THEN 'unlisted' WHEN checksum_sha256 IS NULL THEN 'no_checksum'
            WHEN lower(checksum_sha256) = sha256(gz_bytes) THEN 'ok' ELSE 'mismatch' END AS verdict,
       count(*) OVER (PARTITION BY gz_bytes) AS copies
FROM raw_files LEFT JOIN store_listing ON file_path = object_key
