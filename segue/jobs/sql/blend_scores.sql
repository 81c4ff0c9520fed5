-- uses: neighborhood_scores, title_scores, popularity_scores
SELECT pid, track_uri, n.weight AS neighborhood, t.weight AS title, p.weight AS popularity,
       coalesce(n.weight, 0) + coalesce(t.weight, 0) / 4 + coalesce(p.weight, 0) / 500 AS weight
FROM neighborhood_scores n
FULL JOIN title_scores t USING (pid, track_uri)
FULL JOIN popularity_scores p USING (pid, track_uri)
