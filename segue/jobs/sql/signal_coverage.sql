-- uses: candidates, recommend_tracks, seeds, corpus_entries
WITH known AS (
    SELECT pid, count(DISTINCT track_uri) AS n FROM seeds SEMI JOIN corpus_entries USING (track_uri) GROUP BY ALL
)
SELECT pid, coalesce(max(n), 0) AS n_known_seeds, count(track_uri) AS n_candidates, count(pos) AS n_listed,
       count(pos) FILTER (list_contains(signals, 'neighborhood')) AS n_neighborhood,
       count(pos) FILTER (list_contains(signals, 'title')) AS n_title,
       count(pos) FILTER (signals = ['popularity']) AS n_filler,
       min(pos) FILTER (signals = ['popularity']) AS first_filler
FROM query_playlists
LEFT JOIN known USING (pid)
LEFT JOIN candidates USING (pid)
LEFT JOIN recommend_tracks USING (pid, track_uri)
GROUP BY pid
