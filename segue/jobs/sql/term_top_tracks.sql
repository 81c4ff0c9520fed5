-- uses: title_terms, corpus_entries
SELECT term, row_number() OVER (PARTITION BY term ORDER BY weight DESC, track_uri)::INT AS pos, track_uri, weight
FROM (
    SELECT term, track_uri, count(*) AS weight
    FROM title_terms JOIN corpus_entries USING (pid)
    WHERE role = 'corpus'
    GROUP BY ALL
)
QUALIFY pos <= 500
