-- uses: extra_totals
SELECT pid, len(tracks)::INT AS n_tracks, array_to_string(tracks, ', ') AS track_list
FROM (SELECT pid, list(track_uri ORDER BY weight DESC, track_uri)[:500] AS tracks FROM extra_totals GROUP BY ALL)
