-- uses: seeds, corpus_entries, track_rarity_factors
SELECT s.pid AS query_pid, e.pid, count(DISTINCT track_uri) AS n_shared, sum(factor) AS similarity
FROM seeds s JOIN corpus_entries e USING (track_uri) JOIN track_rarity_factors USING (track_uri)
GROUP BY ALL
