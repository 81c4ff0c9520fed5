-- uses: track_rarity_factors
SELECT pid, artist_uri, count(*) AS n, sum(factor) AS factor_sum, list(added_at ORDER BY added_at)[2] AS reached_at
FROM (SELECT DISTINCT * FROM track_adds) JOIN track_rarity_factors USING (track_uri)
WHERE artist_uri IS NOT NULL AND added_at IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
