-- Sessions per length band, with their plays and actions.
WITH summary AS (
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
),
banded AS (
    SELECT CASE WHEN duration_seconds / 60.0 < 10 THEN 1 WHEN duration_seconds / 60.0 < 30 THEN 2
                WHEN duration_seconds / 60.0 < 60 THEN 3 WHEN duration_seconds / 60.0 < 180 THEN 4 ELSE 5 END AS band_order,
           plays, actions
    FROM summary
)
SELECT band_order,
       CASE band_order WHEN 1 THEN 'under 10 min' WHEN 2 THEN '10-30 min' WHEN 3 THEN '30-60 min'
                       WHEN 4 THEN '1-3 h' ELSE '3 h and more' END AS length_band,
       COUNT(*) AS sessions, SUM(plays) AS plays, SUM(actions) AS actions
FROM banded
GROUP BY band_order
