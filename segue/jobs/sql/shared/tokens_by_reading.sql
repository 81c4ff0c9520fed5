-- uses: all_playlists, clean_titles
-- The tokens of every title in three readings: as typed, cleaned, and through the lexicon.
WITH texts AS (
    SELECT 'typed' AS reading, role, pid, lower(name) AS text FROM all_playlists
    UNION ALL
    SELECT 'cleaned', role, pid, cleaned FROM clean_titles
), tokens AS (
    SELECT reading, role, pid, generate_subscripts(pieces, 1) - 1 AS pos, unnest(pieces) AS token
    FROM (SELECT *, regexp_extract_all(text, '[^ \t\n\v\f\r]+') AS pieces FROM texts)
)
SELECT * FROM tokens
UNION ALL
SELECT 'lexicon', role, pid, pos, coalesce(lower(replacement), token)
FROM tokens LEFT JOIN title_lexicon ON token = word
WHERE reading = 'typed' AND (word IS NULL OR replacement IS NOT NULL)
