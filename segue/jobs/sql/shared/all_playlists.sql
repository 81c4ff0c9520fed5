SELECT 'corpus' AS role, pid, name, tracks FROM playlists
UNION ALL
SELECT 'query', pid, name, tracks FROM query_playlists
