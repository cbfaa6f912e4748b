WITH reads AS (
    SELECT *, json_extract_string(record, '$.requestParameters.bucketName') AS bucket_name,
           json_extract(record, '$.additionalEventData.bytesTransferredOut') AS sent
    FROM elements WHERE event_name IN ('GetObject', 'CopyObject')
)
SELECT bucket_name, event_ts::DATE AS event_date, source_ip_address, count(*) AS read_count,
       count(DISTINCT json_extract_string(record, '$.requestParameters.key')) AS unique_objects,
       sum(CASE WHEN json_type(sent) IN ('BIGINT', 'UBIGINT') THEN sent::BIGINT ELSE 0 END)::BIGINT AS bytes_out
FROM reads WHERE bucket_name IS NOT NULL GROUP BY ALL
