-- One row per session over distinct rows (the file a row came in is ignored).
WITH d AS (
    SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
                    page, registration, sessionId, song, status, ts, userAgent, userId
    FROM event_log
)
SELECT CAST(sessionId AS BIGINT) AS session_id,
       MIN(CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END) AS user_id,
       epoch_ms(MIN(ts)) AS first_time,
       epoch_ms(MAX(ts)) AS last_time,
       (MAX(ts) - MIN(ts)) / 1000.0 AS duration_seconds,
       COUNT(*) AS actions,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL THEN struct_pack(song, artist) END) AS distinct_songs
FROM d
GROUP BY sessionId
