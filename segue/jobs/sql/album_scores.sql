-- uses: attribute_scores
SELECT pid, track_uri, weight FROM attribute_scores WHERE kind = 'album'
