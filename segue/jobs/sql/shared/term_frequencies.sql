-- uses: title_terms
SELECT term, count(DISTINCT pid) FILTER (role = 'corpus') AS n FROM title_terms GROUP BY ALL
