-- uses: recommend_tracks
SELECT 1::BIGINT AS line_no, 'team_info,main,example,team@example.com' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY pid), pid || ', ' || string_agg(track_uri, ', ' ORDER BY pos)
FROM recommend_tracks
GROUP BY pid
