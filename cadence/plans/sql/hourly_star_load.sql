-- Row counts of the hourly star tables.
WITH plays AS (
    SELECT *, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id
    FROM event_log WHERE page = 'NextSong'
)
SELECT 'songplays' AS table_name, (SELECT COUNT(*) FROM plays p LEFT JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)) AS row_count
UNION ALL
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, firstName, lastName, gender, level FROM plays WHERE user_id IS NOT NULL)) AS row_count
UNION ALL
SELECT 'songs' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files)) AS row_count
UNION ALL
SELECT 'artists' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_files)) AS row_count
UNION ALL
SELECT 'time' AS table_name, (SELECT COUNT(DISTINCT ts // 1000) FROM plays WHERE ts IS NOT NULL) AS row_count
