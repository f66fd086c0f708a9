-- One row per artist id, name, location and coordinates from the row with the smallest file name.
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn FROM song_files)
WHERE rn = 1
