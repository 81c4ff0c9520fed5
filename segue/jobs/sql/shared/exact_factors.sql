-- uses: corpus_entries
-- Factors in millionths, cut down.
SELECT track_uri, 1000000000000::HUGEINT // count(DISTINCT pid) AS factor FROM corpus_entries GROUP BY ALL
