-- uses: similar_tracks
WITH RECURSIVE edges AS (
    SELECT track_uri, other_uri, n_shared FROM similar_tracks
    UNION
    SELECT other_uri, track_uri, n_shared FROM similar_tracks
), ballots AS (
    SELECT * FROM (FROM edges UNION ALL SELECT track_uri, track_uri, max(n_shared) FROM edges GROUP BY track_uri)
), labels(step, track_uri, label) AS (
    SELECT DISTINCT 0, track_uri, track_uri FROM edges
    UNION ALL
    SELECT step + 1, track_uri, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT step, ballots.track_uri, label, sum(n_shared) AS votes
        FROM ballots JOIN labels ON labels.track_uri = other_uri
        WHERE step < 10
        GROUP BY ALL
    )
    GROUP BY step, track_uri
)
SELECT track_uri, label AS community, count(*) OVER (PARTITION BY label) AS n_tracks FROM labels WHERE step = 10
