WITH windowed AS (
    SELECT (added_at AT TIME ZONE 'UTC')::DATE - unnest([0, 1, 2]) AS window_start, track_uri
    FROM (SELECT DISTINCT * FROM track_adds)
    WHERE track_uri IS NOT NULL AND received_at <= added_at + INTERVAL 24 HOURS
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, track_uri)::INT AS pos, track_uri, n
FROM (SELECT window_start, track_uri, count(*) AS n FROM windowed GROUP BY ALL)
QUALIFY pos <= 750
