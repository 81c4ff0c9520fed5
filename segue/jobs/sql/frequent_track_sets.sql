-- uses: memberships
WITH totals AS (
    SELECT count(DISTINCT pid) AS n_lists, greatest(5, ceil(count(DISTINCT pid) / 200)) AS support FROM memberships
), singles AS MATERIALIZED (
    SELECT pid, track_uri AS last_uri, track_uri AS track_set, count(*) OVER (PARTITION BY track_uri) AS n,
           n / (SELECT n_lists FROM totals) AS expected
    FROM memberships
    QUALIFY n >= (SELECT support FROM totals)
), pairs AS MATERIALIZED (
    SELECT a.pid, b.last_uri, a.track_set || ',' || b.last_uri AS track_set,
           count(*) OVER (PARTITION BY a.track_set, b.last_uri) AS held, a.expected * b.expected AS expected
    FROM singles a JOIN singles b ON a.pid = b.pid AND a.last_uri < b.last_uri
    QUALIFY held >= (SELECT support FROM totals)
), triples AS MATERIALIZED (
    SELECT a.pid, b.last_uri, a.track_set || ',' || b.last_uri AS track_set,
           count(*) OVER (PARTITION BY a.track_set, b.last_uri) AS times, a.expected * b.expected AS expected
    FROM pairs a JOIN singles b ON a.pid = b.pid AND a.last_uri < b.last_uri
    QUALIFY times >= (SELECT support FROM totals)
), found AS (
    SELECT DISTINCT track_set, 2 AS n_tracks, held AS n_playlists, expected FROM pairs
    UNION ALL
    SELECT DISTINCT track_set, 3, times, expected FROM triples
    UNION ALL
    SELECT a.track_set || ',' || b.last_uri, 4, count(*), max(a.expected * b.expected)
    FROM triples a JOIN singles b ON a.pid = b.pid AND a.last_uri < b.last_uri
    GROUP BY a.track_set, b.last_uri
    HAVING count(*) >= (SELECT support FROM totals)
)
SELECT track_set, n_tracks, n_playlists, n_playlists / (SELECT n_lists FROM totals) / expected AS lift FROM found
