-- Violations of the fact table's column rules over raw play rows, one row per rule.
WITH p AS (SELECT * FROM event_log WHERE page = 'NextSong'),
counts AS (
    SELECT
        COUNT(*) FILTER (WHERE ts IS NULL) AS ts_null,
        COUNT(*) FILTER (WHERE userId IS NULL OR NOT regexp_full_match(userId, '[+-]?[0-9]+')
                               OR TRY_CAST(userId AS INTEGER) IS NULL) AS user_id_invalid,
        COUNT(*) FILTER (WHERE sessionId IS NULL) AS session_null,
        COUNT(*) FILTER (WHERE coalesce(length(artist) > 256, false) OR coalesce(length(song) > 256, false)
                               OR coalesce(length(location) > 256, false) OR coalesce(length(userAgent) > 256, false)
                               OR coalesce(length(firstName) > 256, false) OR coalesce(length(lastName) > 256, false)) AS text_too_long,
        COUNT(*) FILTER (WHERE gender IS NOT NULL AND length(gender) <> 1) AS gender_length,
        COUNT(*) FILTER (WHERE song IS NULL OR artist IS NULL OR length IS NULL) AS song_missing
    FROM p
)
SELECT 'ts_null' AS rule, ts_null AS violations FROM counts
UNION ALL SELECT 'user_id_invalid', user_id_invalid FROM counts
UNION ALL SELECT 'session_null', session_null FROM counts
UNION ALL SELECT 'text_too_long', text_too_long FROM counts
UNION ALL SELECT 'gender_length', gender_length FROM counts
UNION ALL SELECT 'song_missing', song_missing FROM counts
