-- uses: recommend_tracks, corpus_entries
SELECT (2 ** floor(log2(n_playlists + 0.5)))::BIGINT AS band, count(*) AS n_tracks, count(slots) AS n_recommended,
       coalesce(sum(slots), 0)::BIGINT AS n_slots,
       coalesce(sum(slots), 0) / (SELECT nullif(count(*), 0) FROM recommend_tracks) AS slot_share,
       sum(n_entries) / (SELECT count(*) FROM corpus_entries) AS entry_share
FROM (SELECT track_uri, count(DISTINCT pid) AS n_playlists, count(*) AS n_entries FROM corpus_entries GROUP BY ALL)
LEFT JOIN (SELECT track_uri, count(*) AS slots FROM recommend_tracks GROUP BY ALL) USING (track_uri)
GROUP BY band
