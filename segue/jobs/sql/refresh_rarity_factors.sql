-- uses: track_rarity_factors, winning_versions
WITH revised AS (
    SELECT entry.track_uri, count(DISTINCT pid) AS n
    FROM (SELECT pid, unnest(tracks) AS entry FROM winning_versions WHERE NOT deleted)
    WHERE entry.track_uri IS NOT NULL
    GROUP BY ALL
)
SELECT track_uri, coalesce(n_playlists, 0) AS old_playlists, coalesce(n, 0) AS new_playlists, 1e6 / n AS factor
FROM track_rarity_factors FULL JOIN revised USING (track_uri)
WHERE n_playlists IS DISTINCT FROM n
