-- uses: corpus_entries, track_rarity_factors
WITH lengths AS (
    SELECT pid, count(track_uri) AS n FROM playlists LEFT JOIN corpus_entries USING (pid) GROUP BY ALL
)
SELECT (SELECT count(*) FROM lengths) AS n_playlists,
       (SELECT count(*) FROM lengths WHERE n = 0) AS n_empty,
       count(*) AS n_entries,
       count(DISTINCT (pid, track_uri)) AS n_pairs,
       count(DISTINCT track_uri) AS n_tracks,
       count(DISTINCT album_uri) AS n_albums,
       count(DISTINCT artist_uri) AS n_artists,
       (SELECT count(*) FROM track_rarity_factors f WHERE f.n_playlists = 1) AS n_single_tracks,
       (SELECT max(f.n_playlists) FROM track_rarity_factors f) AS max_track_playlists,
       (SELECT median(n) FROM lengths) AS median_length
FROM corpus_entries
