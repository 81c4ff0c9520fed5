-- uses: candidates, extra_totals, seeds
WITH parts AS (
    SELECT pid, track_uri, total FROM candidates
    UNION ALL
    SELECT pid, track_uri, weight * 1000000
    FROM extra_totals SEMI JOIN query_playlists USING (pid) ANTI JOIN seeds USING (pid, track_uri)
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY total DESC, track_uri)::INT AS pos,
       track_uri, total / 1e6 AS weight
FROM (SELECT pid, track_uri, sum(total) AS total FROM parts GROUP BY ALL)
QUALIFY pos <= 500
