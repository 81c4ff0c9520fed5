-- uses: unseen_signals
SELECT pid, track_uri, sum(scaled) AS total, list(signal) AS signals
FROM unseen_signals
WHERE signal IN ('neighborhood', 'title', 'popularity')
GROUP BY ALL
