-- uses: seeds, track_rarity_factors
SELECT pid, kind, uri, count(*) AS n, sum(factor) AS factor_sum, count(*) / nullif(max(num_samples), 0) AS share
FROM (SELECT pid, track_uri, unnest(['album', 'artist']) AS kind, unnest([album_uri, artist_uri]) AS uri FROM seeds)
JOIN track_rarity_factors USING (track_uri)
JOIN query_playlists USING (pid)
GROUP BY ALL
HAVING count(uri) >= 2
