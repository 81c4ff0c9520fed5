-- uses: unseen_signals
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY total DESC, track_uri)::INT AS pos,
       track_uri, total / 1e6 AS weight
FROM (SELECT pid, track_uri, sum(scaled) AS total FROM unseen_signals GROUP BY ALL)
QUALIFY pos <= 500
