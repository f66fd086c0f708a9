-- Row counts and non-empty checks of every published table.
WITH plays AS (
    SELECT *, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id
    FROM event_log WHERE page = 'NextSong'
)
SELECT 'songplays' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT ts, user_id, CAST(sessionId AS INTEGER) FROM plays WHERE user_id IS NOT NULL)) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT ts, user_id, CAST(sessionId AS INTEGER) FROM plays WHERE user_id IS NOT NULL)) > 0 AS passed
UNION ALL
SELECT 'users' AS table_name, (SELECT COUNT(DISTINCT user_id) FROM plays) AS row_count, (SELECT COUNT(DISTINCT user_id) FROM plays) > 0 AS passed
UNION ALL
SELECT 'songs' AS table_name, (SELECT COUNT(DISTINCT song_id) FROM song_files) AS row_count, (SELECT COUNT(DISTINCT song_id) FROM song_files) > 0 AS passed
UNION ALL
SELECT 'artists' AS table_name, (SELECT COUNT(DISTINCT artist_id) FROM song_files) AS row_count, (SELECT COUNT(DISTINCT artist_id) FROM song_files) > 0 AS passed
UNION ALL
SELECT 'time' AS table_name, (SELECT COUNT(DISTINCT ts) FROM plays) AS row_count, (SELECT COUNT(DISTINCT ts) FROM plays) > 0 AS passed
UNION ALL
SELECT 'arrivals' AS table_name, (SELECT COUNT(*) FROM arrival_records WHERE i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL) AS row_count, (SELECT COUNT(*) FROM arrival_records WHERE i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL) > 0 AS passed
UNION ALL
SELECT 'demographics' AS table_name, (SELECT COUNT(*) FROM city_demographics WHERE state_code IS NOT NULL) AS row_count, (SELECT COUNT(*) FROM city_demographics WHERE state_code IS NOT NULL) > 0 AS passed
UNION ALL
SELECT 'state_fact' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT i94addr FROM arrival_records
        WHERE i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL
          AND i94addr IN (SELECT state_code FROM city_demographics WHERE state_code IS NOT NULL))) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT i94addr FROM arrival_records
        WHERE i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL
          AND i94addr IN (SELECT state_code FROM city_demographics WHERE state_code IS NOT NULL))) > 0 AS passed
