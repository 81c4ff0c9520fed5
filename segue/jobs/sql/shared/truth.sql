-- uses: seeds
WITH wanted AS (
    SELECT DISTINCT pid, track_uri
    FROM holdout_tracks SEMI JOIN query_playlists USING (pid) ANTI JOIN seeds USING (pid, track_uri)
    WHERE track_uri IS NOT NULL
)
SELECT *, list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(n_truth, 500))]) AS perfect_gain
FROM (SELECT *, count(*) OVER (PARTITION BY pid) AS n_truth FROM wanted)
