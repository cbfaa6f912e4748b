SELECT event_id,
       coalesce(safe[1], 'None') AS safe_user_agent,
       coalesce(safe[2], 'None') AS safe_user_name,
       coalesce(safe[3], 'None') AS safe_request,
       safe IS DISTINCT FROM texts AS was_changed
FROM (SELECT event_id, [user_agent, user_name, request_parameters] AS texts,
             [regexp_replace(substring(t, 1, 500), '[\r\n\t\x00\x1b]', '_', 'g')
              FOR t IN [user_agent, user_name, request_parameters]] AS safe
      FROM calls)
