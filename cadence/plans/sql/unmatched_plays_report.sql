-- How distinct plays resolve under the exact, title-and-artist and rounded-duration rules.
WITH plays AS (
    SELECT *,
           CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
           CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session
    FROM event_log WHERE page = 'NextSong'
),
keyed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ts, user_id, session_id
            ORDER BY item_in_session NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
                     userAgent NULLS FIRST, song NULLS FIRST, artist NULLS FIRST, length NULLS FIRST) AS rn
        FROM plays WHERE user_id IS NOT NULL)
    WHERE rn = 1
),
flags AS (
    SELECT EXISTS (SELECT 1 FROM song_files s WHERE s.title = k.song AND s.artist_name = k.artist AND s.duration = k.length) AS e,
           EXISTS (SELECT 1 FROM song_files s WHERE s.title = k.song AND s.artist_name = k.artist) AS t,
           EXISTS (SELECT 1 FROM song_files s WHERE s.title = k.song AND s.artist_name = k.artist
                                                AND round(s.duration) = round(k.length)) AS r
    FROM keyed k
)
SELECT COUNT(*) AS plays, COUNT(*) FILTER (WHERE e) AS matched_exact, COUNT(*) FILTER (WHERE t) AS matched_title_artist,
       COUNT(*) FILTER (WHERE r) AS matched_rounded, COUNT(*) - COUNT(*) FILTER (WHERE t) AS unmatched
FROM flags
