-- Latest row (greatest file name) per (session, item).
WITH consolidated AS (
    SELECT nullif(artist, '') AS artist, nullif(firstName, '') AS first_name, nullif(gender, '') AS gender,
           CASE WHEN regexp_full_match(itemInSession, '[+-]?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) END AS item_in_session,
           nullif(lastName, '') AS last_name, TRY_CAST(nullif(length, '') AS DOUBLE) AS length,
           nullif(level, '') AS level, nullif(location, '') AS location,
           CASE WHEN regexp_full_match(sessionId, '[+-]?[0-9]+') THEN TRY_CAST(sessionId AS INTEGER) END AS session_id,
           nullif(song, '') AS song,
           CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
           file_name
    FROM event_csv_rows
    WHERE artist IS NOT NULL AND artist <> ''
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session
                                 ORDER BY file_name DESC, artist DESC NULLS LAST, song DESC NULLS LAST, length DESC NULLS LAST) AS rn
    FROM consolidated WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
)
SELECT session_id, item_in_session, artist AS artist_name, song AS song_title, length AS song_length
FROM ranked WHERE rn = 1
