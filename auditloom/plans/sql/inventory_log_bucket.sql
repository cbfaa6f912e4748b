SELECT coalesce(file_path, earlier.object_key) AS object_key,
       CASE WHEN earlier.object_key IS NULL THEN 'added' WHEN file_path IS NULL THEN 'removed'
            WHEN earlier.size_bytes <> octet_length(gz_bytes) OR lower(earlier.checksum_sha256) <> sha256(gz_bytes)
            THEN 'changed' ELSE 'unchanged' END AS change_kind,
       octet_length(gz_bytes) AS size_bytes, printf('%x-%x', epoch_us(modified_at), octet_length(gz_bytes)) AS etag,
       make_timestamp(epoch_us(modified_at)) AS last_modified, sha256(gz_bytes) AS checksum_sha256
FROM raw_files FULL JOIN store_listing AS earlier ON file_path = earlier.object_key
