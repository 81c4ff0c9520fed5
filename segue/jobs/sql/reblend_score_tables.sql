-- uses: seeds
-- The divisors 1, 4, 500 and 3, 3, 7 all divide 10,500.
WITH divisors (blend, feed, divisor) AS (
    VALUES ('standard', 'radio', 1), ('standard', 'editorial', 4), ('standard', 'acoustic', 500),
           ('retuned', 'radio', 3), ('retuned', 'editorial', 3), ('retuned', 'acoustic', 7)
), ranked AS (
    SELECT blend, pid, track_uri,
           row_number() OVER (
               PARTITION BY blend, pid ORDER BY sum(weight::HUGEINT * (10500 // divisor)) DESC, track_uri
           ) AS pos
    FROM extra_scores JOIN divisors USING (feed) ANTI JOIN seeds USING (pid, track_uri)
    WHERE pid IS NOT NULL AND track_uri IS NOT NULL AND weight IS NOT NULL
    GROUP BY blend, pid, track_uri
)
SELECT DISTINCT blend, 1::BIGINT AS line_no, 'team_info,main,example,team@example.com' AS line FROM divisors
UNION ALL
SELECT blend, 1 + row_number() OVER (PARTITION BY blend ORDER BY pid),
       pid || ', ' || string_agg(track_uri, ', ' ORDER BY pos)
FROM ranked
WHERE pos <= 500
GROUP BY blend, pid
