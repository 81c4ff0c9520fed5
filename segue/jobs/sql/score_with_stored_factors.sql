-- uses: winning_versions, seeds, track_rarity_factors, seed_affinity
WITH revised AS (
    SELECT pid, entry.* FROM (SELECT pid, unnest(tracks) AS entry FROM winning_versions WHERE NOT deleted)
    WHERE entry.track_uri IS NOT NULL
), neighbors AS (
    SELECT s.pid AS query_pid, e.pid, sum(factor) AS similarity
    FROM seeds s JOIN revised e USING (track_uri) JOIN track_rarity_factors USING (track_uri)
    GROUP BY ALL
), credits AS (
    SELECT DISTINCT track_uri, unnest(['album', 'artist']) AS kind, unnest([album_uri, artist_uri]) AS uri FROM revised
)
SELECT 'neighborhood' AS signal_name, query_pid AS pid, track_uri, sum(similarity) AS weight
FROM neighbors JOIN revised USING (pid)
GROUP BY query_pid, track_uri
UNION ALL
SELECT kind, pid, track_uri, sum(factor_sum) FROM seed_affinity JOIN credits USING (kind, uri) GROUP BY ALL
