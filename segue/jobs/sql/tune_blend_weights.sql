-- uses: truth, unseen_signals
-- Weights are counted in quarters.
WITH grid AS (
    SELECT album, unnest([0, 1, 4, 16]) AS artist FROM (SELECT unnest([0, 1, 4, 16]) AS album)
), multipliers AS (
    SELECT album, artist, unnest(['neighborhood', 'title', 'popularity', 'album', 'artist']) AS signal,
           unnest([4, 4, 4, album, artist]) AS quarters
    FROM grid
), listed AS (
    SELECT album, artist, pid, track_uri,
           row_number() OVER (PARTITION BY album, artist, pid ORDER BY sum(scaled * quarters) DESC, track_uri) AS pos
    FROM unseen_signals JOIN multipliers USING (signal)
    WHERE quarters > 0
    GROUP BY album, artist, pid, track_uri
    QUALIFY pos <= 500
), sums AS (
    SELECT album, artist, sum((pos <= n_truth)::INT / n_truth) AS found, sum(1 / log2(pos + 1) / perfect_gain) AS gain
    FROM listed JOIN truth USING (pid, track_uri)
    GROUP BY ALL
), means AS (
    SELECT album / 4 AS album_weight, artist / 4 AS artist_weight,
           coalesce(found, 0) / (SELECT nullif(count(DISTINCT pid), 0) FROM truth) AS r_precision,
           coalesce(gain, 0) / (SELECT nullif(count(DISTINCT pid), 0) FROM truth) AS ndcg
    FROM grid LEFT JOIN sums USING (album, artist)
)
SELECT *, row_number() OVER (ORDER BY round(ndcg, 9) DESC, album_weight, artist_weight) = 1 AS is_best FROM means
