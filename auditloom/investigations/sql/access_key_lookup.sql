SELECT count(*) AS total_events, min(event_time) AS earliest_event, max(event_time) AS latest_event
FROM calls WHERE access_key_id = 'LKEY0000000000000002'
