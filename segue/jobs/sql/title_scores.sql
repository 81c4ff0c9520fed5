-- uses: title_scores_by_reading
SELECT pid, track_uri, weight FROM title_scores_by_reading WHERE reading = 'typed'
