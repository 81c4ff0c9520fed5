-- One row per occurrence of a track in the corpus.
SELECT pid, pos, entry.track_uri, entry.album_uri, entry.artist_uri
FROM (SELECT pid, unnest(tracks) AS entry, generate_subscripts(tracks, 1) AS pos FROM playlists)
WHERE entry.track_uri IS NOT NULL
