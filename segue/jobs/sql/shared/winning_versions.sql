SELECT *
FROM (
    SELECT pid, revision_id, modified_at, deleted, name, tracks FROM playlist_revisions
    UNION ALL
    SELECT pid, NULL, modified_at, false, name, tracks FROM playlists
)
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, revision_id DESC NULLS LAST) = 1
