-- uses: winning_versions, merge_playlist_revisions
SELECT pid, w.revision_id, w.modified_at, deleted, alive.name, track_list
FROM winning_versions w LEFT JOIN merge_playlist_revisions alive USING (pid)
