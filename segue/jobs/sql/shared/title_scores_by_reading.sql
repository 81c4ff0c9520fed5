-- uses: tokens_by_reading, stems, corpus_entries
WITH terms AS (
    SELECT reading, role, pid, stem FROM tokens_by_reading JOIN stems USING (token) WHERE length(stem) >= 3
), matches AS (
    SELECT reading, q.pid AS query_pid, p.pid, count(*) AS overlap
    FROM (SELECT DISTINCT * FROM terms WHERE role = 'query') q JOIN terms p USING (reading, stem)
    WHERE p.role = 'corpus'
    GROUP BY ALL
)
SELECT reading, query_pid AS pid, track_uri, sum(overlap)::BIGINT AS weight
FROM matches JOIN corpus_entries USING (pid)
GROUP BY reading, query_pid, track_uri
