-- uses: recommend_tracks, seeds, exact_factors, corpus_entries, title_terms
WITH by_seed AS (
    SELECT s.pid, listed.track_uri, s.track_uri AS top_seed, sum(factor) AS given
    FROM seeds s
    JOIN exact_factors USING (track_uri)
    JOIN corpus_entries holder USING (track_uri)
    JOIN corpus_entries listed ON listed.pid = holder.pid
    GROUP BY s.pid, listed.track_uri, s.track_uri
    QUALIFY row_number() OVER (PARTITION BY s.pid, listed.track_uri ORDER BY given DESC, top_seed) = 1
), by_term AS (
    SELECT q.pid, track_uri, term AS top_term, count(*) / 4 AS term_weight
    FROM (SELECT DISTINCT pid, term FROM title_terms WHERE role = 'query') q
    JOIN title_terms holder USING (term)
    JOIN corpus_entries listed ON listed.pid = holder.pid AND holder.role = 'corpus'
    GROUP BY q.pid, track_uri, term
    QUALIFY row_number() OVER (PARTITION BY q.pid, track_uri ORDER BY term_weight DESC, term) = 1
)
SELECT pid, pos, track_uri, top_seed, given / 1e6 AS seed_weight, top_term, term_weight
FROM recommend_tracks LEFT JOIN by_seed USING (pid, track_uri) LEFT JOIN by_term USING (pid, track_uri)
