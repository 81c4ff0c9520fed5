-- uses: truth, recommend_tracks
SELECT pid, n_truth, count(pos) AS n_hits,
       count(*) FILTER (pos <= n_truth) / n_truth AS r_precision,
       coalesce(sum(1 / log2(pos + 1) / perfect_gain), 0) AS ndcg,
       min(pos) AS first_hit
FROM truth LEFT JOIN recommend_tracks USING (pid, track_uri)
GROUP BY pid, n_truth
