SELECT count(*) AS file_count, count(*) FILTER (NOT is_good) AS unreadable_files,
       coalesce(sum(record_count), 0)::BIGINT AS total_events
FROM json_files
