-- Events (equal in every column but the file) delivered more than once.
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts, userId AS user_id, page,
       COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files
FROM event_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
         page, registration, sessionId, song, status, ts, userAgent, userId
HAVING COUNT(*) > 1
