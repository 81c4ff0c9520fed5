-- uses: candidates, resolve_track_catalog
WITH allowed AS (
    SELECT pid, track_uri, artist_uri, total
    FROM candidates JOIN resolve_track_catalog USING (track_uri)
    QUALIFY artist_uri IS NULL OR row_number() OVER (PARTITION BY pid, artist_uri ORDER BY total DESC, track_uri) <= 5
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY total DESC, track_uri)::INT AS pos,
       track_uri, artist_uri, total / 1e6 AS weight
FROM allowed
QUALIFY pos <= 500
