-- Weekly cohorts of new listeners, with a row for every later week up to the latest play.
WITH keyed AS (
    SELECT *, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id
    FROM event_log
    WHERE page = 'NextSong'
),
weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
    FROM keyed WHERE user_id IS NOT NULL
),
users AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM users GROUP BY cohort_week),
grid AS (
    SELECT cohort_week, cohort_size, unnest(range(0, (SELECT date_diff('day', cohort_week, max(week)) // 7 + 1 FROM weeks))) AS week_number
    FROM cohorts
),
active AS (
    SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_number, count(*) AS listeners
    FROM weeks JOIN users USING (user_id)
    GROUP BY ALL
)
SELECT cohort_week, CAST(week_number AS INTEGER) AS week_number, cohort_size, coalesce(listeners, 0) AS listeners,
       coalesce(listeners, 0) / cohort_size AS retained_share
FROM grid LEFT JOIN active USING (cohort_week, week_number)
