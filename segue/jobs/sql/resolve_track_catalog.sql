-- uses: corpus_entries
SELECT track_uri,
       first(album_uri ORDER BY with_album DESC, album_uri) FILTER (album_uri IS NOT NULL) AS album_uri,
       first(artist_uri ORDER BY with_artist DESC, artist_uri) FILTER (artist_uri IS NOT NULL) AS artist_uri,
       count(DISTINCT album_uri) AS n_albums,
       count(DISTINCT artist_uri) AS n_artists
FROM (
    SELECT *, count(*) OVER (PARTITION BY track_uri, album_uri) AS with_album,
              count(*) OVER (PARTITION BY track_uri, artist_uri) AS with_artist
    FROM corpus_entries
)
GROUP BY track_uri
