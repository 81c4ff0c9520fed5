-- uses: popular_tracks, seeds
SELECT pid, track_uri, (501 - rank() OVER (PARTITION BY pid ORDER BY n DESC))::INT AS weight
FROM (SELECT pid, unnest((SELECT list(popular_tracks) FROM popular_tracks), recursive := true) FROM query_playlists)
ANTI JOIN seeds USING (pid, track_uri)
QUALIFY weight > 0
