-- uses: memberships, similar_tracks, exact_factors
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY total DESC, track_uri)::INT AS pos,
       track_uri, total / 1e6 AS weight
FROM (
    SELECT pid, other_uri AS track_uri, sum(factor * n_shared) AS total
    FROM memberships JOIN exact_factors USING (track_uri) JOIN similar_tracks USING (track_uri)
    GROUP BY pid, other_uri
) ANTI JOIN memberships USING (pid, track_uri)
QUALIFY pos <= 10
