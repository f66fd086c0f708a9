-- Counts the gate checks on the keyed star tables, in order.
WITH plays AS (
    SELECT *, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id
    FROM event_log WHERE page = 'NextSong'
)
SELECT 'songplays' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT ts, user_id, CAST(sessionId AS INTEGER) FROM plays WHERE user_id IS NOT NULL)) AS check_value
UNION ALL
SELECT 'users' AS table_name, (SELECT COUNT(DISTINCT user_id) FROM plays) AS check_value
UNION ALL
SELECT 'songs' AS table_name, (SELECT COUNT(DISTINCT song_id) FROM song_files) AS check_value
UNION ALL
SELECT 'artists' AS table_name, (SELECT COUNT(DISTINCT artist_id) FROM song_files) AS check_value
UNION ALL
SELECT 'time' AS table_name, (SELECT COUNT(DISTINCT ts) FROM plays) AS check_value
