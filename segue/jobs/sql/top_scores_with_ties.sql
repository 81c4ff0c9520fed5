-- uses: extra_totals
SELECT pid, track_uri, weight::BIGINT AS weight, rank() OVER (PARTITION BY pid ORDER BY weight DESC)::INT AS rank
FROM extra_totals
QUALIFY rank <= 500
