-- uses: exact_similarity, title_scores, popularity_scores, attribute_catalog
-- Every signal's exact score, in millionths, for the tracks that a query does not hold.
WITH favored AS (
    SELECT pid, kind, uri, sum(factor) AS weight
    FROM (SELECT pid, track_uri, unnest(['album', 'artist']) AS kind, unnest([album_uri, artist_uri]) AS uri FROM seeds)
    JOIN exact_factors USING (track_uri)
    GROUP BY ALL
    HAVING count(uri) >= 2
), scored AS (
    SELECT 'neighborhood' AS signal, query_pid AS pid, track_uri, sum(similarity) AS weight, 1 AS divisor
    FROM exact_similarity JOIN corpus_entries USING (pid)
    GROUP BY query_pid, track_uri
    UNION ALL
    SELECT 'title', pid, track_uri, weight::HUGEINT * 1000000, 4 FROM title_scores
    UNION ALL
    SELECT 'popularity', pid, track_uri, weight::HUGEINT * 1000000, 500 FROM popularity_scores
    UNION ALL
    SELECT kind, pid, track_uri, sum(weight), 1
    FROM favored JOIN attribute_catalog USING (kind, uri)
    GROUP BY kind, pid, track_uri
)
SELECT *, weight // divisor AS scaled FROM scored ANTI JOIN seeds USING (pid, track_uri)
