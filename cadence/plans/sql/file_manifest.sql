-- Rows contributed by each source file of the event log and the song catalog.
SELECT 'event_log' AS source_table, file_name, COUNT(*) AS row_count FROM event_log GROUP BY file_name
UNION ALL
SELECT 'song_files' AS source_table, file_name, COUNT(*) AS row_count FROM song_files GROUP BY file_name
