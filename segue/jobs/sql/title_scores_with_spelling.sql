-- uses: title_terms, title_spelling_variants, corpus_entries
WITH terms AS (
    SELECT role, pid, coalesce(correction, term) AS term FROM title_terms LEFT JOIN title_spelling_variants USING (term)
)
SELECT q.pid, track_uri, count(*) AS weight
FROM (SELECT DISTINCT * FROM terms WHERE role = 'query') q
JOIN terms p USING (term)
JOIN corpus_entries e ON e.pid = p.pid AND p.role = 'corpus'
GROUP BY ALL
