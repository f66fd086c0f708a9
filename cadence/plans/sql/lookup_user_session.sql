-- The session of the smallest stored (user, session) key, in item order.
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
        SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
                                     ORDER BY file_name DESC, artist DESC NULLS LAST, song DESC NULLS LAST,
                                              first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
        FROM consolidated WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL)
    WHERE rn = 1
),
first_key AS (SELECT user_id, session_id FROM stored ORDER BY user_id, session_id LIMIT 1)
SELECT s.item_in_session, s.artist AS artist_name, s.song AS song_title, s.first_name, s.last_name
FROM stored s JOIN first_key k ON s.user_id = k.user_id AND s.session_id = k.session_id
ORDER BY s.item_in_session
