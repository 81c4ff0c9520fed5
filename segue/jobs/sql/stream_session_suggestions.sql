-- uses: similar_tracks, exact_factors, memberships
WITH adds AS (
    SELECT pid, added_at, track_uri,
           added_at <= lag(added_at) OVER (PARTITION BY pid ORDER BY added_at) + INTERVAL 30 MINUTES AS continues
    FROM track_adds
    WHERE track_uri IS NOT NULL AND added_at IS NOT NULL
), sessions AS (
    SELECT DISTINCT pid, track_uri,
           max(if(continues, NULL, added_at)) OVER (PARTITION BY pid ORDER BY added_at) AS session_start
    FROM adds
)
SELECT pid, session_start,
       row_number() OVER (PARTITION BY pid, session_start ORDER BY total DESC, track_uri)::INT AS pos,
       track_uri, total / 1e6 AS weight
FROM (
    SELECT pid, session_start, other_uri AS track_uri, sum(factor * n_shared) AS total
    FROM sessions JOIN exact_factors USING (track_uri) JOIN similar_tracks USING (track_uri)
    GROUP BY pid, session_start, other_uri
)
ANTI JOIN sessions USING (pid, session_start, track_uri)
ANTI JOIN memberships USING (pid, track_uri)
QUALIFY pos <= 5
