-- uses: delivered_files, delivered_playlists
SELECT role, file_name, status,
       count(idx) AS n_playlists,
       count(idx) - count(pid) AS n_without_pid,
       count(pid) FILTER (NOT is_last) AS n_superseded,
       count(pid) FILTER (is_last) AS n_usable
FROM delivered_files LEFT JOIN delivered_playlists USING (role, file_name)
GROUP BY ALL
