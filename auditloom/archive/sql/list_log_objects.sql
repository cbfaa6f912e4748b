SELECT object_key, size_bytes, trim(etag, '"') AS etag, make_timestamp(epoch_us(last_modified)) AS last_modified
FROM store_listing
WHERE regexp_matches(object_key, '^AWSLogs/000100000001/Trail/na-lake-1/2025/07/2[567]')
  AND ends_with(object_key, '.gz')
