-- Distinct logged-in users per UTC day.
SELECT CAST(epoch_ms(ts) AS DATE) AS day, COUNT(DISTINCT TRY_CAST(userId AS BIGINT)) AS active_users
FROM event_log
WHERE auth = 'Logged In' AND regexp_full_match(userId, '[+-]?[0-9]+') AND ts IS NOT NULL
GROUP BY 1
