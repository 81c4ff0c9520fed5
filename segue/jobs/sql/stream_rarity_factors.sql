-- uses: corpus_entries
SELECT track_uri, count(*) AS n_occurrences, count(DISTINCT pid) AS n_playlists, 1e6 / count(DISTINCT pid) AS factor
FROM (
    SELECT pid, track_uri FROM corpus_entries
    UNION ALL
    SELECT pid, track_uri FROM (SELECT DISTINCT * FROM track_adds) WHERE track_uri IS NOT NULL
)
GROUP BY ALL
