-- uses: corpus_entries
SELECT track_uri, count(DISTINCT pid) AS n_playlists, 1e6 / count(DISTINCT pid) AS factor
FROM corpus_entries
GROUP BY ALL
