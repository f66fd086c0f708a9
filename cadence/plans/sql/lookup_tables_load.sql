-- Row counts of the consolidated CSV and the three keyed play tables.
WITH c AS (
    SELECT CASE WHEN regexp_full_match(itemInSession, '[+-]?[0-9]+') THEN TRY_CAST(itemInSession AS INTEGER) END AS item,
           CASE WHEN regexp_full_match(sessionId, '[+-]?[0-9]+') THEN TRY_CAST(sessionId AS INTEGER) END AS session,
           CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid,
           nullif(song, '') AS title
    FROM event_csv_rows WHERE artist IS NOT NULL AND artist <> ''
)
SELECT 'consolidated_events' AS table_name, (SELECT COUNT(*) FROM c) AS row_count
UNION ALL
SELECT 'session_item', (SELECT COUNT(*) FROM (SELECT DISTINCT session, item FROM c WHERE session IS NOT NULL AND item IS NOT NULL))
UNION ALL
SELECT 'user_session', (SELECT COUNT(*) FROM (SELECT DISTINCT uid, session, item FROM c
                                                WHERE uid IS NOT NULL AND session IS NOT NULL AND item IS NOT NULL))
UNION ALL
SELECT 'song_listeners', (SELECT COUNT(*) FROM (SELECT DISTINCT title, session, uid, item FROM c
                                                  WHERE title IS NOT NULL AND session IS NOT NULL AND uid IS NOT NULL AND item IS NOT NULL))
