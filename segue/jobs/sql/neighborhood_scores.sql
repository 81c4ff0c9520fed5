-- uses: neighbor_similarity, corpus_entries
SELECT query_pid AS pid, track_uri, sum(similarity) AS weight
FROM neighbor_similarity JOIN corpus_entries USING (pid)
GROUP BY query_pid, track_uri
