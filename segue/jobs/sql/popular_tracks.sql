-- uses: corpus_entries
SELECT row_number() OVER (ORDER BY n DESC, track_uri)::INT AS pos, track_uri, n
FROM (SELECT track_uri, count(*) AS n FROM corpus_entries GROUP BY ALL)
QUALIFY pos <= 750
