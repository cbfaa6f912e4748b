WITH typed AS (
    SELECT *, CASE WHEN value_type = 'VARCHAR' THEN 'string'
                   WHEN value_type IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(value_type)
                   ELSE 'number' END AS json_type
    FROM record_fields WHERE value_type <> 'NULL'
)
SELECT field_name, json_type, count(*) AS record_count, min(log_day) AS first_day, max(log_day) AS last_day,
       count(*) OVER (PARTITION BY field_name) > 1 AS mixed_types
FROM typed GROUP BY field_name, json_type
