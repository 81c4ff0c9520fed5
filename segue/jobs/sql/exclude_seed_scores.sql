-- uses: seeds
SELECT pid, track_uri, feed, weight FROM extra_scores ANTI JOIN seeds USING (pid, track_uri)
