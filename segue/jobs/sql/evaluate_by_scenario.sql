-- uses: evaluate_recommendations, resolve_track_catalog, recommend_tracks, truth, seeds
WITH wanted AS (
    SELECT DISTINCT pid, n_truth, artist_uri
    FROM truth JOIN resolve_track_catalog USING (track_uri)
    WHERE artist_uri IS NOT NULL
), listed AS (
    SELECT pid, artist_uri, min(pos) AS pos
    FROM recommend_tracks JOIN resolve_track_catalog USING (track_uri)
    GROUP BY ALL
), artists AS (
    SELECT pid, count(*) FILTER (pos <= n_truth) / count(*) AS artist_precision
    FROM wanted LEFT JOIN listed USING (pid, artist_uri)
    GROUP BY pid
), scenarios AS (
    SELECT pid, coalesce(regexp_matches(name, '[^ \t\n\v\f\r]'), false) AS has_title,
           count(DISTINCT track_uri) AS n_seeds
    FROM query_playlists LEFT JOIN seeds USING (pid)
    GROUP BY ALL
)
SELECT has_title, list_max([step FOR step IN [0, 1, 5, 10, 25, 100] IF step <= n_seeds]) AS min_seeds,
       count(*) AS n_queries, avg(r_precision) AS r_precision, avg(artist_precision) AS artist_precision,
       avg(ndcg) AS ndcg, avg(coalesce((first_hit - 1) // 10, 51)) AS clicks
FROM evaluate_recommendations JOIN scenarios USING (pid) LEFT JOIN artists USING (pid)
GROUP BY ALL
