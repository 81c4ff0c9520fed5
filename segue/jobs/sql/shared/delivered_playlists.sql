-- uses: delivered_files
SELECT role, file_name, idx, playlist.pid, playlist.name, playlist.num_samples, playlist.tracks,
       row_number() OVER (PARTITION BY role, playlist.pid ORDER BY file_name DESC, idx DESC) = 1 AS is_last
FROM (
    SELECT role, file_name, generate_subscripts(content, 1) - 1 AS idx, unnest(content) AS playlist
    FROM delivered_files
)
