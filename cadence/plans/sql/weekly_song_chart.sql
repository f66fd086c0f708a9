-- The 100 most played songs of each week, with their place the week before and weeks on the chart.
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
    SELECT DISTINCT CAST(date_trunc('week', epoch_ms(k.ts)) AS DATE) AS week, l.song_id, k.ts, k.user_id, k.sessionId
    FROM keyed k JOIN lookup l ON k.song = l.title AND k.artist = l.artist_name AND k.length = l.duration
    WHERE k.user_id IS NOT NULL AND k.ts IS NOT NULL
),
chart AS (
    SELECT week, song_id, count(*) AS plays,
           CAST(row_number() OVER (PARTITION BY week ORDER BY count(*) DESC, song_id) AS INTEGER) AS rank
    FROM heard GROUP BY week, song_id
    QUALIFY rank <= 100
),
names AS (
    SELECT s.song_id, s.title, a.artist_name
    FROM (SELECT * FROM song_files QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_name) = 1) s
    JOIN (SELECT * FROM song_files QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name) = 1) a USING (artist_id)
)
SELECT c.week, c.rank, c.song_id, n.title, n.artist_name, c.plays, p.rank AS previous_rank,
       (SELECT CAST(count(*) AS INTEGER) FROM chart e WHERE e.song_id = c.song_id AND e.week <= c.week) AS weeks_on_chart
FROM chart c
LEFT JOIN chart p ON p.song_id = c.song_id AND p.week = c.week - 7
LEFT JOIN names n ON n.song_id = c.song_id
