WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_name) AS size
    FROM (SELECT DISTINCT user_name, recipient_account_id, event_name FROM calls
          WHERE user_name <> '' AND recipient_account_id IS NOT NULL AND event_name IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b USING (recipient_account_id, event_name)
WHERE a.user_name < b.user_name GROUP BY a.user_name, b.user_name, a.size, b.size HAVING similarity >= 0.5
