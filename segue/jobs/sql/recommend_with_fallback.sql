-- uses: unseen_signals, exact_similarity
WITH usable AS (
    SELECT *
    FROM unseen_signals
    WHERE signal IN ('neighborhood', 'popularity')
       OR signal = 'title' AND pid NOT IN (SELECT query_pid FROM exact_similarity)
    QUALIFY row_number() OVER (PARTITION BY pid, track_uri ORDER BY signal = 'popularity') = 1
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY signal = 'popularity', weight DESC, track_uri)::INT AS pos,
       track_uri, signal AS source
FROM usable
QUALIFY pos <= 500
