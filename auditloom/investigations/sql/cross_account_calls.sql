SELECT shared_event_id, min(caller_account) AS caller_account,
       coalesce(string_agg(DISTINCT recipient_account_id, ',' ORDER BY recipient_account_id), '') AS accounts,
       count(DISTINCT event_id) AS event_count, min(event_time) AS first_event,
       count(DISTINCT recipient_account_id) < 2 AS one_sided
FROM calls WHERE shared_event_id IS NOT NULL GROUP BY shared_event_id
