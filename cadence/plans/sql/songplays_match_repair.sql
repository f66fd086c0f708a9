-- Plays with their exact song, else the nearest one whose plain title and artist agree.
WITH plays AS (
    SELECT *, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id
    FROM event_log WHERE page = 'NextSong'
),
fact AS (
    SELECT ts, user_id, CAST(sessionId AS INTEGER) AS session_id, song, artist, length
    FROM plays WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ts, user_id, sessionId
        ORDER BY itemInSession NULLS FIRST, level NULLS FIRST, location NULLS FIRST, userAgent NULLS FIRST,
                 song NULLS FIRST, artist NULLS FIRST, length NULLS FIRST) = 1
),
exact AS (
    SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
    FROM song_files GROUP BY title, artist_name, duration
),
catalog AS (
    SELECT trim(lower(nfc_normalize(title))) AS t, trim(lower(nfc_normalize(artist_name))) AS a, duration, song_id, artist_id FROM song_files
),
near AS (
    SELECT f.song, f.artist, f.length, c.song_id, c.artist_id
    FROM (SELECT DISTINCT song, artist, length FROM fact) f
    JOIN catalog c ON trim(lower(nfc_normalize(f.song))) = c.t AND trim(lower(nfc_normalize(f.artist))) = c.a
                  AND round(abs(c.duration - f.length), 5) <= 1
    QUALIFY row_number() OVER (PARTITION BY f.song, f.artist, f.length ORDER BY round(abs(c.duration - f.length), 5), c.song_id) = 1
)
SELECT epoch_ms(f.ts) AS start_time, f.user_id, f.session_id, coalesce(e.song_id, n.song_id) AS song_id,
       CASE WHEN e.song_id IS NOT NULL THEN e.artist_id ELSE n.artist_id END AS artist_id,
       CASE WHEN e.song_id IS NOT NULL THEN 'exact' WHEN n.song_id IS NOT NULL THEN 'repaired' ELSE 'none' END AS match
FROM fact f
LEFT JOIN exact e ON f.song = e.title AND f.artist = e.artist_name AND f.length = e.duration
LEFT JOIN near n ON f.song = n.song AND f.artist = n.artist AND f.length = n.length
