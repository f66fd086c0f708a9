-- Plays and distinct listeners per artist and UTC month.
WITH fact AS (
    WITH plays AS (
        SELECT *,
               CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
               CAST(sessionId AS INTEGER) AS session_id,
               CAST(itemInSession AS INTEGER) AS item_in_session
        FROM event_log
        WHERE page = 'NextSong'
    ),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY ts, user_id, session_id
            ORDER BY item_in_session NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
                     userAgent NULLS FIRST, song NULLS FIRST, artist NULLS FIRST, length NULLS FIRST) AS rn
        FROM plays
        WHERE user_id IS NOT NULL
    ),
    lookup AS (
        SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
        FROM song_files
        WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
        GROUP BY title, artist_name, duration
    )
    SELECT CAST(row_number() OVER (ORDER BY k.ts, k.user_id, k.session_id) - 1 AS BIGINT) AS songplay_id,
           epoch_ms(k.ts) AS start_time,
           k.user_id,
           k.level,
           l.song_id,
           l.artist_id,
           k.session_id,
           k.location,
           k.userAgent AS user_agent,
           CAST(year(epoch_ms(k.ts)) AS INTEGER) AS year,
           CAST(month(epoch_ms(k.ts)) AS INTEGER) AS month
    FROM ranked k
    LEFT JOIN lookup l ON k.song = l.title AND k.artist = l.artist_name AND k.length = l.duration
    WHERE k.rn = 1
),
artists_dim AS (
    SELECT artist_id, artist_name AS name FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn FROM song_files)
    WHERE rn = 1
)
SELECT f.artist_id, a.name, f.year, f.month, COUNT(*) AS plays, COUNT(DISTINCT f.user_id) AS listeners
FROM fact f LEFT JOIN artists_dim a ON f.artist_id = a.artist_id
WHERE f.artist_id IS NOT NULL
GROUP BY f.artist_id, a.name, f.year, f.month
