SELECT pid, track_uri, sum(weight) AS weight
FROM extra_scores
WHERE pid IS NOT NULL AND track_uri IS NOT NULL AND weight IS NOT NULL
GROUP BY ALL
