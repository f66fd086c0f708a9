-- Runs of unchanged level per user, in play order, with validity intervals.
WITH plays AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
           ts, CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session, level
    FROM event_log WHERE page = 'NextSong'
),
marked AS (
    SELECT *, lag(level) OVER (PARTITION BY user_id
                               ORDER BY ts NULLS FIRST, session_id NULLS FIRST, item_in_session NULLS FIRST, level NULLS FIRST) AS prev,
              row_number() OVER (PARTITION BY user_id
                                 ORDER BY ts NULLS FIRST, session_id NULLS FIRST, item_in_session NULLS FIRST, level NULLS FIRST) AS pos
    FROM plays WHERE user_id IS NOT NULL
),
starts AS (SELECT * FROM marked WHERE pos = 1 OR prev IS DISTINCT FROM level)
SELECT user_id, level, epoch_ms(ts) AS valid_from,
       lead(epoch_ms(ts)) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, session_id NULLS FIRST, item_in_session NULLS FIRST) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, session_id NULLS FIRST, item_in_session NULLS FIRST) IS NULL AS is_current
FROM starts
