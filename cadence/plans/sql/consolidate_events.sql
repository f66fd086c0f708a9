-- The eleven-column play table of the CSV files (rows with an artist).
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
)
SELECT artist, first_name, gender, item_in_session, last_name, length, level, location, session_id, song, user_id
FROM consolidated
