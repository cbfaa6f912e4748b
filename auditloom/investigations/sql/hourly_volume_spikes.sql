WITH hours AS (
    SELECT recipient_account_id, date_trunc('hour', event_time) AS hour_start, count(*) AS event_count
    FROM calls WHERE event_time IS NOT NULL AND recipient_account_id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(event_count), 0)::BIGINT FROM hours AS earlier
               WHERE earlier.recipient_account_id = hours.recipient_account_id
                 AND earlier.hour_start < hours.hour_start
                 AND earlier.hour_start >= hours.hour_start - INTERVAL 24 HOUR) AS previous_count
    FROM hours WHERE event_count >= 20 AND hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 24 HOUR
)
SELECT *, 24 * event_count / nullif(previous_count, 0) AS spike_ratio
FROM compared WHERE 24 * event_count > 5 * previous_count
