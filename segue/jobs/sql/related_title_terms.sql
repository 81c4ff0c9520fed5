-- uses: term_top_tracks, term_frequencies, title_terms
WITH profiles AS (
    SELECT term, track_uri, count(*) OVER (PARTITION BY term) AS size FROM term_top_tracks WHERE pos <= 100
), compared AS (
    SELECT a.term, b.term AS other_term, count(*) AS n_shared, count(*) / (max(a.size + b.size) - count(*)) AS jaccard
    FROM profiles a JOIN profiles b ON a.track_uri = b.track_uri AND a.term != b.term
    WHERE a.term IN (SELECT term FROM title_terms WHERE role = 'query')
      AND b.term IN (SELECT term FROM term_frequencies WHERE n >= 3)
    GROUP BY ALL
)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY jaccard DESC, other_term)::INT AS pos,
       other_term, n_shared, jaccard
FROM compared
QUALIFY pos <= 5
