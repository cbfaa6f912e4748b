SELECT files AS total_files, bytes / 1048576 AS total_size_mb, bytes / 1073741824 AS total_size_gb,
       bytes / nullif(files, 0) / 1024 AS avg_file_size_kb, first_day, last_day, days AS total_days,
       files / nullif(days, 0) AS files_per_day, bytes / 1048576 / nullif(days, 0) AS mb_per_day,
       records AS total_events, records / nullif(files, 0) AS avg_records_per_file
FROM (SELECT count(*) AS files, coalesce(sum(size_bytes), 0) AS bytes,
             coalesce(sum(record_count), 0)::BIGINT AS records,
             min(log_day) AS first_day, max(log_day) AS last_day, count(DISTINCT log_day) AS days
      FROM json_files)
