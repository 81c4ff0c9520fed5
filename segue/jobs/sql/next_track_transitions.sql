-- uses: transitions
SELECT track_uri, row_number() OVER (PARTITION BY track_uri ORDER BY n DESC, next_uri)::INT AS pos, next_uri, n, share
FROM transitions
QUALIFY pos <= 10
