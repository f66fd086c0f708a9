-- Per daily file: lines, lines from an earlier UTC day, and the largest lag in days.
WITH l AS (
    SELECT file_name,
           date_diff('day', CAST(epoch_ms(ts) AS DATE),
                     CAST(try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE)) AS lag
    FROM event_log
)
SELECT file_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE lag > 0) AS late_lines,
       CAST(coalesce(MAX(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_days_late
FROM l GROUP BY file_name
