-- uses: blend_scores, album_scores, artist_scores
SELECT pid, track_uri, neighborhood, title, popularity, a.weight AS album, r.weight AS artist,
       coalesce(b.weight, 0) + coalesce(a.weight, 0) + coalesce(r.weight, 0) AS weight
FROM blend_scores b FULL JOIN album_scores a USING (pid, track_uri) FULL JOIN artist_scores r USING (pid, track_uri)
