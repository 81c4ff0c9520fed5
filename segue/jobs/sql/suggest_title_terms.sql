-- uses: exact_similarity, title_terms
WITH totals AS (
    SELECT query_pid AS pid, term, sum(similarity) AS total
    FROM exact_similarity JOIN (SELECT DISTINCT pid, term FROM title_terms WHERE role = 'corpus') USING (pid)
    GROUP BY query_pid, term
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY total DESC, term)::INT AS pos, term, total / 1e6 AS weight
FROM totals ANTI JOIN (SELECT pid, term FROM title_terms WHERE role = 'query') USING (pid, term)
QUALIFY pos <= 3
