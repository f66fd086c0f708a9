-- Typed staging rows of the event log, one per line.
SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, length, level, location, method, page, CAST(registration AS BIGINT) AS registration,
       CAST(sessionId AS INTEGER) AS session_id, song, CAST(status AS INTEGER) AS status, ts,
       epoch_ms(ts) AS start_time, userAgent AS user_agent,
       CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
       file_name
FROM event_log
