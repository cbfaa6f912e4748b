WITH RECURSIVE walks AS (
    SELECT DISTINCT indicator_text AS access_key_id, 0 AS hops, indicator_text AS start_key, [indicator_text] AS seen
    FROM watch_indicators WHERE indicator_kind = 'access_key' AND indicator_text <> ''
    UNION ALL
    SELECT issued_key, min(hops) + 1, start_key, any_value(list_append(seen, issued_key))
    FROM walks JOIN key_links ON caller = access_key_id
    WHERE NOT list_contains(seen, issued_key) GROUP BY issued_key, start_key
),
nearest AS (
    SELECT access_key_id, hops, start_key FROM walks
    QUALIFY row_number() OVER (PARTITION BY access_key_id ORDER BY hops, start_key) = 1
)
SELECT nearest.*, count(calls.access_key_id) AS event_count, count(DISTINCT recipient_account_id) AS account_count
FROM nearest LEFT JOIN calls ON calls.access_key_id = nearest.access_key_id GROUP BY ALL
