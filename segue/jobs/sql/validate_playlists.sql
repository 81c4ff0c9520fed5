-- uses: all_playlists, playlist_entries, seeds, corpus_entries
WITH counted AS (
    SELECT role, pid,
           count(*) - count(track_uri) AS null_track,
           count(track_uri) FILTER (album_uri IS NULL) AS null_album,
           count(track_uri) FILTER (artist_uri IS NULL) AS null_artist,
           count(track_uri) - count(DISTINCT track_uri) AS repeated_track
    FROM playlist_entries
    GROUP BY ALL
), found AS (
    SELECT role, pid, unnest(['null_track', 'null_album', 'null_artist', 'repeated_track']) AS problem,
           unnest([null_track, null_album, null_artist, repeated_track]) AS n
    FROM counted
    UNION ALL
    SELECT role, pid, 'no_title', 1 FROM all_playlists WHERE name IS NULL OR NOT regexp_matches(name, '[^ \t\n\v\f\r]')
    UNION ALL
    SELECT role, pid, 'no_tracks', 1 FROM all_playlists WHERE coalesce(len(tracks), 0) = 0
    UNION ALL
    SELECT 'query', pid, 'unknown_seed', count(*) FROM seeds ANTI JOIN corpus_entries USING (track_uri) GROUP BY pid
    UNION ALL
    SELECT 'query', pid, 'wrong_num_samples', 1
    FROM query_playlists
    WHERE num_samples IS DISTINCT FROM coalesce(len(tracks), 0)
)
SELECT * FROM found WHERE n > 0
