-- Every stored play of the most played title.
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
        SELECT *, row_number() OVER (PARTITION BY song, session_id, user_id, item_in_session
                                     ORDER BY file_name DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
        FROM consolidated
        WHERE song IS NOT NULL AND session_id IS NOT NULL AND user_id IS NOT NULL AND item_in_session IS NOT NULL)
    WHERE rn = 1
),
title AS (SELECT song FROM stored GROUP BY song ORDER BY COUNT(*) DESC, song LIMIT 1)
SELECT s.session_id, s.user_id, s.item_in_session, s.first_name, s.last_name
FROM stored s JOIN title t ON s.song = t.song
