SELECT log_day, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes, sum(size_bytes) / 1048576 AS size_mb,
       max(size_bytes) AS largest_bytes
FROM json_files GROUP BY ALL
