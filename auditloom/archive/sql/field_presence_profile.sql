SELECT field_name, count(*) AS record_count, count(*) FILTER (value_type = 'NULL') AS null_count,
       count(DISTINCT file_path) AS file_count,
       count(*) / (SELECT count(*) FROM elements WHERE is_object) AS presence_rate
FROM record_fields GROUP BY field_name
