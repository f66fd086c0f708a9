-- The play heard at the smallest stored (session, item) key.
WITH consolidated AS (
    SELECT nullif(artist, '') AS artist, nullif(firstName, '') AS first_name, nullif(lastName, '') AS last_name,
           CASE WHEN regexp_full_match(itemInSession, '[+-]?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) END AS item_in_session,
           TRY_CAST(nullif(length, '') AS DOUBLE) AS length,
           CASE WHEN regexp_full_match(sessionId, '[+-]?[0-9]+') THEN TRY_CAST(sessionId AS INTEGER) END AS session_id,
           nullif(song, '') AS song,
           CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
           file_name
    FROM event_csv_rows
    WHERE artist IS NOT NULL AND artist <> ''
),
stored AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session
                                     ORDER BY file_name DESC, artist DESC NULLS LAST, song DESC NULLS LAST, length DESC NULLS LAST) AS rn
        FROM consolidated WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL)
    WHERE rn = 1
)
SELECT artist AS artist_name, song AS song_title, length AS song_length
FROM stored
ORDER BY session_id, item_in_session
LIMIT 1
