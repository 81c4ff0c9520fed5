-- uses: memberships
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY track_uri) AS df FROM memberships
)
SELECT a.track_uri,
       row_number() OVER (PARTITION BY a.track_uri ORDER BY count(*) * count(*) / b.df DESC, b.track_uri)::INT AS pos,
       b.track_uri AS other_uri, count(*) AS n_shared, count(*) / sqrt(a.df * b.df) AS cosine
FROM held a JOIN held b ON a.pid = b.pid AND a.track_uri != b.track_uri
GROUP BY a.track_uri, b.track_uri, a.df, b.df
HAVING count(*) >= 2
QUALIFY pos <= 20
