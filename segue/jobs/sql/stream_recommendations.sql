-- uses: recommend_tracks
SELECT pid, count(pos)::INT AS n_tracks, coalesce(string_agg(track_uri, ', ' ORDER BY pos), '') AS track_list
FROM query_playlists LEFT JOIN recommend_tracks USING (pid)
GROUP BY pid
