WITH files AS (
    SELECT 'corpus' AS role, file_name, body FROM slice_files
    UNION ALL
    SELECT 'query', file_name, body FROM query_files
)
SELECT role, file_name,
       from_json(if(json_valid(body), body, NULL),
                 '{"playlists": [{"pid": "BIGINT", "name": "VARCHAR", "num_samples": "BIGINT",
                   "tracks": [{"track_uri": "VARCHAR", "album_uri": "VARCHAR", "artist_uri": "VARCHAR"}]}]}'
       ).playlists AS content,
       CASE WHEN body IS NULL OR NOT regexp_matches(body, '[^ \t\n\v\f\r]') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN content IS NULL THEN 'no_playlists'
            ELSE 'ok' END AS status
FROM files
