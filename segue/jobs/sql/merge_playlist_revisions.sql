-- uses: winning_versions
SELECT pid, revision_id, name, modified_at, coalesce(len(tracks), 0)::INT AS n_entries,
       coalesce(array_to_string([entry.track_uri FOR entry IN tracks], ','), '') AS track_list
FROM winning_versions
WHERE NOT deleted
