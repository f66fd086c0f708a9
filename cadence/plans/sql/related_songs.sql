-- Sessions that each two songs share, and the ten closest songs of each.
WITH keyed AS (
    SELECT *, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id
    FROM event_log
    WHERE page = 'NextSong'
),
lookup AS (
    SELECT title, artist_name, duration, min(song_id) AS song_id
    FROM song_files GROUP BY title, artist_name, duration
),
heard AS (
    SELECT DISTINCT k.sessionId AS session_id, l.song_id
    FROM keyed k JOIN lookup l ON k.song = l.title AND k.artist = l.artist_name AND k.length = l.duration
    WHERE k.user_id IS NOT NULL
),
pairs AS (
    SELECT a.song_id, b.song_id AS related_song_id, count(*) AS shared_sessions
    FROM heard a JOIN heard b ON a.session_id = b.session_id AND a.song_id <> b.song_id
    GROUP BY ALL
)
SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY shared_sessions DESC, related_song_id) AS INTEGER) AS rank,
       related_song_id, shared_sessions
FROM pairs
QUALIFY rank <= 10
