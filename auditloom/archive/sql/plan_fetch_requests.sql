WITH sizes AS (
    SELECT fetch_id, folder, count(object_key) AS objects, sum(size_bytes) AS bytes
    FROM requested_folders LEFT JOIN store_listing ON starts_with(object_key, folder) AND ends_with(object_key, '.gz')
    GROUP BY ALL
)
SELECT fetch_id, bucket_name, status,
       CASE WHEN status = 'ok' THEN count(folder) END AS day_count,
       CASE WHEN status = 'ok' THEN coalesce(sum(objects), 0)::BIGINT END AS object_count,
       CASE WHEN status = 'ok' THEN coalesce(sum(bytes), 0)::BIGINT END AS total_bytes,
       CASE WHEN status = 'ok' THEN count(*) FILTER (objects = 0) END AS empty_days
FROM checked_requests LEFT JOIN sizes USING (fetch_id) GROUP BY fetch_id, bucket_name, status
