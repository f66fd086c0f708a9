-- Distinct (user, names, gender, level) tuples over plays with a user id.
SELECT DISTINCT
       CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level
FROM event_log
WHERE page = 'NextSong'
  AND CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END IS NOT NULL
