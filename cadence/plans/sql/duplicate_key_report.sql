-- Declared keys occurring more than once: song ids, record ids and play keys.
SELECT 'song_id' AS key_name, song_id AS key_value, COUNT(*) AS occurrences
FROM song_files WHERE song_id IS NOT NULL GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'cicid', CAST(CAST(cicid AS DECIMAL(38, 0)) AS VARCHAR), COUNT(*)
FROM arrival_records WHERE cicid IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'play', CAST(ts AS VARCHAR) || '|' || userId || '|' || CAST(sessionId AS VARCHAR), COUNT(*)
FROM event_log
WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL
GROUP BY 2 HAVING COUNT(*) > 1
