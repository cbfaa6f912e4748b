SELECT event_source, event_name, parameter_name, count(*) AS call_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT *, unnest(list_distinct(json_keys(request))) AS parameter_name FROM calls) GROUP BY ALL
