-- uses: corpus_entries
SELECT 'album' AS kind, album_uri AS uri, track_uri FROM corpus_entries WHERE album_uri IS NOT NULL
UNION
SELECT 'artist', artist_uri, track_uri FROM corpus_entries WHERE artist_uri IS NOT NULL
