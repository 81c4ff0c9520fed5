-- uses: candidates
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY total DESC, track_uri)::INT AS pos,
       track_uri, total / 1e6 AS weight
FROM candidates
QUALIFY pos <= 500
