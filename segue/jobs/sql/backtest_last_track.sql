-- uses: corpus_entries, memberships
WITH hidden AS (
    SELECT pid, arg_max(track_uri, pos) AS track_uri
    FROM corpus_entries e
    GROUP BY pid
    HAVING count(DISTINCT e.track_uri) >= 2
), reduced AS (
    SELECT *, count(*) OVER (PARTITION BY track_uri) AS df FROM memberships ANTI JOIN hidden USING (pid, track_uri)
), offers AS (
    SELECT a.track_uri, b.track_uri AS other_uri, 1000000000000::HUGEINT // a.df * count(*) AS weight
    FROM reduced a JOIN reduced b ON a.pid = b.pid AND a.track_uri != b.track_uri
    GROUP BY a.track_uri, b.track_uri, a.df, b.df
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY a.track_uri ORDER BY count(*) * count(*) / b.df DESC, other_uri) <= 20
), suggested AS (
    SELECT pid, track_uri, row_number() OVER (PARTITION BY pid ORDER BY total DESC, track_uri)::INT AS pos
    FROM (
        SELECT pid, other_uri AS track_uri, sum(weight) AS total
        FROM reduced JOIN offers USING (track_uri)
        GROUP BY pid, other_uri
    ) ANTI JOIN reduced USING (pid, track_uri)
    QUALIFY pos <= 10
)
SELECT pid, track_uri AS hidden_track, track_uri IN (SELECT track_uri FROM reduced) AS known, pos
FROM hidden LEFT JOIN suggested USING (pid, track_uri)
