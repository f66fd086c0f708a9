-- Typed staging rows of the song catalog, one per file.
SELECT song_id, title, artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
       duration, CAST(year AS INTEGER) AS year, CAST(num_songs AS INTEGER) AS num_songs, file_name
FROM song_files
