SELECT record_date, recipient_account_id, count(*) FILTER (is_old AND NOT is_evidence) AS deleted_count,
       count(*) FILTER (is_old AND is_evidence) AS held_count, count(*) - deleted_count AS remaining_count
FROM (SELECT recipient_account_id, coalesce(event_time, delivered_at)::DATE AS record_date,
             record_date < DATE '2025-07-25' AS is_old,
             EXISTS (FROM triage_labels AS verdict WHERE verdict.event_id = calls.event_id AND is_malicious)
             OR EXISTS (FROM watch_indicators WHERE indicator_text <> '' AND event_time IS NOT NULL
                 AND indicator_text = CASE indicator_kind WHEN 'ip' THEN source_ip_address
                     WHEN 'access_key' THEN access_key_id WHEN 'user_name' THEN user_name
                     WHEN 'role_name' THEN role_name END
                 AND coalesce(epoch_us(event_time) >= epoch_us(valid_from), true)
                 AND coalesce(epoch_us(event_time) < epoch_us(valid_to), true)) AS is_evidence
      FROM calls)
GROUP BY record_date, recipient_account_id
