-- uses: title_terms
SELECT q.pid AS query_pid, p.pid, count(*) AS overlap
FROM (SELECT DISTINCT pid, term FROM title_terms WHERE role = 'query') q JOIN title_terms p USING (term)
WHERE p.role = 'corpus'
GROUP BY ALL
