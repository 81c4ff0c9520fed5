-- uses: seeds, corpus_entries, exact_factors
SELECT s.pid AS query_pid, e.pid, sum(factor) AS similarity
FROM seeds s JOIN corpus_entries e USING (track_uri) JOIN exact_factors USING (track_uri)
GROUP BY ALL
