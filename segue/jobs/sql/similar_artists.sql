-- uses: corpus_entries
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY artist_uri) AS df FROM (SELECT DISTINCT pid, artist_uri FROM corpus_entries)
), compared AS (
    SELECT a.artist_uri, b.artist_uri AS other_uri, count(*) AS n_shared,
           count(*) / (max(a.df + b.df) - count(*)) AS jaccard
    FROM held a JOIN held b ON a.pid = b.pid AND a.artist_uri != b.artist_uri
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT artist_uri, row_number() OVER (PARTITION BY artist_uri ORDER BY jaccard DESC, other_uri)::INT AS pos,
       other_uri, n_shared, jaccard
FROM compared
QUALIFY pos <= 10
