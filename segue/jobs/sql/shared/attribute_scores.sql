-- uses: seed_affinity, attribute_catalog
SELECT kind, pid, track_uri, sum(factor_sum) AS weight
FROM seed_affinity JOIN attribute_catalog USING (kind, uri)
GROUP BY ALL
