-- One row per occurrence of a track in a query.
SELECT pid, entry.track_uri, entry.album_uri, entry.artist_uri
FROM (SELECT pid, unnest(tracks) AS entry FROM query_playlists)
WHERE entry.track_uri IS NOT NULL
