-- One row per user: names from the first play by (ts, session, item), level from the last.
WITH plays AS (
    SELECT CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
           ts, CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
           firstName AS first_name, lastName AS last_name, gender, level
    FROM event_log WHERE page = 'NextSong'
),
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, session_id NULLS FIRST, item_in_session NULLS FIRST,
                              first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST) AS first_rn,
           row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, session_id DESC NULLS LAST,
                              item_in_session DESC NULLS LAST, level DESC NULLS LAST) AS last_rn
    FROM plays WHERE user_id IS NOT NULL
)
SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level
FROM ordered f JOIN ordered l ON f.user_id = l.user_id AND l.last_rn = 1
WHERE f.first_rn = 1
