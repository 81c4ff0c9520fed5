-- uses: corpus_entries
SELECT DISTINCT pid, track_uri FROM corpus_entries
