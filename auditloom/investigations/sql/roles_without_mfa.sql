SELECT caller_account, role_name, count(*) AS event_count, count(*) FILTER (unprotected) AS events_without_mfa,
       count(DISTINCT access_key_id) FILTER (unprotected) AS keys_without_mfa,
       max(event_time) FILTER (unprotected) AS last_without_mfa
FROM (SELECT *, json_extract_string(who, '$.sessionContext.attributes.mfaAuthenticated') = 'false' AS unprotected
      FROM calls WHERE role_name <> '')
GROUP BY ALL HAVING events_without_mfa > 0
