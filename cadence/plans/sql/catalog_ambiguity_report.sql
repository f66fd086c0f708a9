-- Title and artist-name pairs naming more than one song id.
SELECT title, artist_name, COUNT(DISTINCT song_id) AS songs, COUNT(*) AS catalog_rows,
       MIN(duration) AS min_duration, MAX(duration) AS max_duration
FROM song_files
GROUP BY title, artist_name
HAVING COUNT(DISTINCT song_id) > 1
