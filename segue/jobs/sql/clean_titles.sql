-- uses: all_playlists
SELECT role, pid,
       regexp_replace(
           regexp_replace(regexp_replace(lower(name), '^rt ', ''), 'https?://[^ \t\n\v\f\r]+', '', 'g'),
           '[^a-z0-9 \t\n\v\f\r]', '', 'g'
       ) AS cleaned
FROM all_playlists
