WITH gaps AS (
    SELECT account_id, aws_region, log_day, count(*) AS objects, sum(size_bytes) AS bytes,
           log_day - (row_number() OVER (PARTITION BY account_id, aws_region ORDER BY log_day))::INT AS run
    FROM trail_files WHERE stage <> 'raw' GROUP BY account_id, aws_region, log_day HAVING bool_and(stage = 'store')
)
SELECT account_id, aws_region, min(log_day) AS gap_start, max(log_day) AS gap_end, count(*) AS gap_days,
       sum(objects)::BIGINT AS object_count, sum(bytes)::BIGINT AS total_bytes
FROM gaps GROUP BY account_id, aws_region, run
