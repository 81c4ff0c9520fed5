-- uses: tokens_by_reading
-- The English Snowball stemmer, step by step. p1 and p2 count the characters before the regions R1 and R2.
WITH exceptions(token, stem) AS (
    VALUES ('skis', 'ski'), ('skies', 'sky'), ('dying', 'die'), ('lying', 'lie'), ('tying', 'tie'),
           ('idly', 'idl'), ('gently', 'gentl'), ('ugly', 'ugli'), ('early', 'earli'), ('only', 'onli'),
           ('singly', 'singl'), ('sky', 'sky'), ('news', 'news'), ('howe', 'howe'), ('atlas', 'atlas'),
           ('cosmos', 'cosmos'), ('bias', 'bias'), ('andes', 'andes')
), suffixes(step, suffix, replacement) AS (
    VALUES (2, 'tional', 'tion'), (2, 'enci', 'ence'), (2, 'anci', 'ance'), (2, 'abli', 'able'),
           (2, 'entli', 'ent'), (2, 'izer', 'ize'), (2, 'ization', 'ize'), (2, 'ational', 'ate'),
           (2, 'ation', 'ate'), (2, 'ator', 'ate'), (2, 'alism', 'al'), (2, 'aliti', 'al'), (2, 'alli', 'al'),
           (2, 'fulness', 'ful'), (2, 'ousli', 'ous'), (2, 'ousness', 'ous'), (2, 'iveness', 'ive'),
           (2, 'iviti', 'ive'), (2, 'biliti', 'ble'), (2, 'bli', 'ble'), (2, 'ogi', 'og'), (2, 'fulli', 'ful'),
           (2, 'lessli', 'less'), (2, 'li', ''),
           (3, 'tional', 'tion'), (3, 'ational', 'ate'), (3, 'alize', 'al'), (3, 'icate', 'ic'),
           (3, 'iciti', 'ic'), (3, 'ical', 'ic'), (3, 'ful', ''), (3, 'ness', ''), (3, 'ative', '')
), marked AS MATERIALIZED (
    SELECT DISTINCT token,
           regexp_replace(
               regexp_replace(translate(token, '‘’‛', ''''''''), '^''', ''), '(^|[aeiouy])y', '\1Y', 'g'
           ) AS w
    FROM tokens_by_reading
), regions AS MATERIALIZED (
    SELECT token,
           length(regexp_extract(w, '(?s)^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS p1,
           p1 + length(regexp_extract(substr(w, p1 + 1), '(?s)^(.*?[aeiouy][^aeiouy]|.*)')) AS p2,
           regexp_replace(w, '(''s''|''s|'')$', '') AS w
    FROM marked
), step_1a AS MATERIALIZED (
    SELECT token, p1, p2,
           CASE WHEN w LIKE '%sses' THEN left(w, -2)
                WHEN w LIKE '%ied' OR w LIKE '%ies' THEN left(w, if(length(w) > 4, -2, -1))
                WHEN w LIKE '%us' OR w LIKE '%ss' THEN w
                WHEN w LIKE '%s' AND regexp_matches(left(w, -2), '[aeiouy]') THEN left(w, -1)
                ELSE w END AS w
    FROM regions
), step_1b AS MATERIALIZED (
    SELECT token, p1, p2,
           CASE WHEN head = w THEN w
                WHEN regexp_matches(w, 'eed(ly)?$') THEN if(length(head) >= p1, head || 'ee', w)
                WHEN NOT regexp_matches(head, '[aeiouy]') THEN w
                WHEN regexp_matches(head, '(at|bl|iz)$') THEN head || 'e'
                WHEN regexp_matches(head, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(head, -1)
                WHEN length(head) = p1
                     AND regexp_matches(head, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$') THEN head || 'e'
                ELSE head END AS w
    FROM (SELECT *, regexp_replace(w, '(eedly|eed|edly|ed|ingly|ing)$', '') AS head FROM step_1a)
), step_1c AS MATERIALIZED (
    SELECT token, p1, p2, if(length(w) > 2 AND regexp_matches(w, '[^aeiouy][yY]$'), left(w, -1) || 'i', w) AS w
    FROM step_1b
), step_2 AS MATERIALIZED (
    SELECT token, p1, p2, left(w, -length(suffix)) AS head,
           if(length(head) >= p1 AND (suffix != 'ogi' OR head LIKE '%l')
              AND (suffix != 'li' OR regexp_matches(head, '[cdeghkmnrt]$')), head || replacement, w) AS w
    FROM step_1c LEFT JOIN suffixes ON step = 2 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(suffix) DESC) = 1
), step_3 AS MATERIALIZED (
    SELECT token, p1, p2,
           if(length(w) - length(suffix) >= if(suffix = 'ative', p2, p1),
              left(w, -length(suffix)) || replacement, w) AS w
    FROM step_2 LEFT JOIN suffixes ON step = 3 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(suffix) DESC) = 1
), step_4 AS MATERIALIZED (
    SELECT token, p1, p2,
           regexp_replace(
               w, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|ion)$', ''
           ) AS head,
           if(length(head) >= p2 AND (w NOT LIKE '%ion' OR regexp_matches(head, '[st]$')), head, w) AS w
    FROM step_3
), step_5 AS MATERIALIZED (
    SELECT token,
           CASE WHEN (w LIKE '%e' OR w LIKE '%ll') AND length(w) > p2 THEN left(w, -1)
                WHEN w LIKE '%e' AND length(w) > p1
                     AND NOT regexp_matches(w, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])e$') THEN left(w, -1)
                ELSE w END AS w
    FROM step_4
)
SELECT token,
       CASE WHEN length(token) <= 2 THEN token
            WHEN exceptions.stem IS NOT NULL THEN exceptions.stem
            WHEN step_1a.w IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed')
                THEN step_1a.w
            ELSE replace(step_5.w, 'Y', 'y') END AS stem
FROM step_5 JOIN step_1a USING (token) LEFT JOIN exceptions USING (token)
