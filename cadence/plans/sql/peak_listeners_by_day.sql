-- Listeners are counted at every start of a play and at every midnight, where each peak begins.
WITH plays AS (
    SELECT DISTINCT user_id, ts AS starts, ts + CAST(round(length * 1000) AS BIGINT) AS ends
    FROM (
        SELECT *, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id
        FROM event_log
        WHERE page = 'NextSong' AND length > 0 AND isfinite(length)
    )
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
instants AS (
    SELECT starts AS instant FROM plays
    UNION
    SELECT starts // 86400000 * 86400000 FROM plays
),
listening AS (
    SELECT i.instant, count(DISTINCT p.user_id) AS listeners
    FROM instants i JOIN plays p ON p.starts <= i.instant AND i.instant < p.ends
    GROUP BY i.instant
)
SELECT CAST(epoch_ms(instant) AS DATE) AS day, max(listeners) AS peak_listeners, epoch_ms(arg_min(instant, (-listeners, instant))) AS peak_time
FROM listening
GROUP BY day
