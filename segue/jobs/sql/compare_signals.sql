-- uses: truth, recommend_tracks, recommend_all_signals, unseen_signals, seeds
WITH listed AS (
    SELECT signal AS variant, pid, track_uri,
           row_number() OVER (PARTITION BY signal, pid ORDER BY weight DESC, track_uri) AS pos
    FROM unseen_signals
    QUALIFY pos <= 500
    UNION ALL
    SELECT 'blend', pid, track_uri, pos FROM recommend_tracks
    UNION ALL
    SELECT 'all', pid, track_uri, pos FROM recommend_all_signals
), judged AS (
    SELECT variant, pid, count(*) FILTER (pos <= n_truth) / n_truth AS r_precision,
           coalesce(sum(1 / log2(pos + 1) / perfect_gain), 0) AS ndcg
    FROM (
        SELECT *, unnest(['neighborhood', 'title', 'popularity', 'album', 'artist', 'blend', 'all']) AS variant
        FROM truth
    )
    LEFT JOIN listed USING (variant, pid, track_uri)
    GROUP BY variant, pid, n_truth
)
SELECT variant, CASE WHEN n_seeds IS NULL THEN 'none' WHEN n_seeds < 10 THEN 'few' ELSE 'many' END AS seed_band,
       count(*) AS n_queries, avg(r_precision) AS r_precision, avg(ndcg) AS ndcg
FROM judged LEFT JOIN (SELECT pid, count(DISTINCT track_uri) AS n_seeds FROM seeds GROUP BY ALL) USING (pid)
GROUP BY ALL
