-- uses: transitions, track_rarity_factors
WITH RECURSIVE nodes AS (
    SELECT track_uri, count(*) OVER () AS n_nodes, track_uri NOT IN (SELECT track_uri FROM transitions) AS is_end
    FROM track_rarity_factors
), walk(step, track_uri, score, is_end) AS (
    SELECT 0, track_uri, 1 / n_nodes, is_end FROM nodes
    UNION ALL
    SELECT step + 1, track_uri,
           0.15::DOUBLE / n_nodes + 0.85 * (coalesce(received, 0) + sum(if(walk.is_end, score, 0)) OVER () / n_nodes),
           walk.is_end
    FROM walk
    JOIN nodes USING (track_uri)
    LEFT JOIN (
        SELECT next_uri AS track_uri, sum(score * share) AS received
        FROM walk JOIN transitions USING (track_uri)
        GROUP BY next_uri
    ) USING (track_uri)
    WHERE step < 10
)
SELECT track_uri, score FROM walk WHERE step = 10
