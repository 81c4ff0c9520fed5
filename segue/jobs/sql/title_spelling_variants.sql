-- uses: term_frequencies
-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the edit itself is found by code point.
SELECT a.term, b.term AS correction, a.n AS n_term, b.n AS n_correction
FROM term_frequencies a JOIN term_frequencies b ON a.n < 5 AND b.n >= 5 AND levenshtein(a.term, b.term) <= 4
WHERE list_bool_or([
    left(a.term, i) = left(b.term, i) AND (
        substr(a.term, i + 2) IN (substr(b.term, i + 1), substr(b.term, i + 2))
        OR substr(a.term, i + 1) = substr(b.term, i + 2)
    )
    FOR i IN generate_series(0, length(a.term))
])
QUALIFY row_number() OVER (PARTITION BY a.term ORDER BY b.n DESC, b.term) = 1
