-- uses: exact_similarity, corpus_entries, seeds
WITH closest AS (
    SELECT * FROM exact_similarity
    QUALIFY row_number() OVER (PARTITION BY query_pid ORDER BY similarity DESC, pid) <= 100
), totals AS (
    SELECT query_pid AS pid, track_uri, sum(similarity) AS total
    FROM closest JOIN corpus_entries USING (pid)
    GROUP BY query_pid, track_uri
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY total DESC, track_uri)::INT AS pos,
       track_uri, total / 1e6 AS weight
FROM totals ANTI JOIN seeds USING (pid, track_uri)
QUALIFY pos <= 500
