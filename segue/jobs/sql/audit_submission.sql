-- uses: stream_recommendations
-- The main job's lists can only fall short in length.
SELECT pid, true AS is_query, (n_tracks > 0)::BIGINT AS n_lines, n_tracks::BIGINT AS n_tracks,
       0::BIGINT AS n_repeats, 0::BIGINT AS n_seeds, 0::BIGINT AS n_unknown, n_tracks = 500 AS is_valid
FROM stream_recommendations
