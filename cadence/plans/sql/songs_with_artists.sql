-- Song dimension joined to the artist dimension on artist id.
WITH songs_dim AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_name) AS rn FROM song_files) WHERE rn = 1
),
artists_dim AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn FROM song_files) WHERE rn = 1
)
SELECT s.song_id, s.title, s.artist_id, s.duration, CAST(s.year AS INTEGER) AS year,
       a.artist_name, a.artist_location
FROM songs_dim s JOIN artists_dim a ON s.artist_id = a.artist_id
