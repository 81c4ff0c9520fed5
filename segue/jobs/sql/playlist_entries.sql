-- uses: all_playlists
SELECT role, pid, pos::INT AS pos, entry.track_uri, entry.album_uri, entry.artist_uri
FROM (SELECT role, pid, generate_subscripts(tracks, 1) - 1 AS pos, unnest(tracks) AS entry FROM all_playlists)
