-- uses: corpus_entries
SELECT *, n / sum(n) OVER (PARTITION BY track_uri) AS share
FROM (
    SELECT a.track_uri, b.track_uri AS next_uri, count(*) AS n
    FROM corpus_entries a JOIN corpus_entries b ON a.pid = b.pid AND a.pos + 1 = b.pos AND a.track_uri != b.track_uri
    GROUP BY ALL
)
