WITH uses AS (
    SELECT *, request ->> '$.bucketName' AS bucket_name FROM calls
    WHERE event_time IS NOT NULL AND error_code IS NULL AND bucket_name <> ''
), grants AS (
    SELECT DISTINCT bucket_name, event_time, statement ->> '$.Principal' AS grantee, true AS granted
    FROM (SELECT *, unnest(json_extract(request, '$.bucketPolicy.Statement[*]')) AS statement
          FROM uses WHERE event_name = 'PutBucketPolicy')
    WHERE (statement ->> '$.Effect') = 'Allow' AND json_type(statement, '$.Principal') = 'VARCHAR'
      AND grantee IS DISTINCT FROM recipient_account_id
), states AS (
    SELECT bucket_name, grantee, event_time AS exposed_at,
           min(event_time) FILTER (granted IS NULL)
               OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closed_at
    FROM (SELECT DISTINCT bucket_name, event_time FROM uses WHERE event_name = 'PutBucketPolicy')
    JOIN (SELECT DISTINCT bucket_name, grantee FROM grants) USING (bucket_name)
    LEFT JOIN grants USING (bucket_name, grantee, event_time)
    WINDOW in_order AS (PARTITION BY bucket_name, grantee ORDER BY event_time)
    QUALIFY granted AND lag(granted) OVER in_order IS NULL
)
SELECT *, (SELECT count(*) FROM uses
           WHERE uses.bucket_name = states.bucket_name AND event_name IN ('GetObject', 'CopyObject')
             AND event_time >= exposed_at AND coalesce(event_time < closed_at, true)) AS read_count
FROM states
