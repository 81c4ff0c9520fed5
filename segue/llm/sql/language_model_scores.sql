WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), trigrams AS (
    SELECT *, lag(c, 2) OVER text AS a, lag(c) OVER text AS b
    FROM (SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM split)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    -- How often all other documents hold the n-grams that end in each word.
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
           count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS n1,
           count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
           count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM trigrams
), scored AS (
    SELECT doc_id, n1 = 0 AS is_unknown, least(place, 3) - sign(n1) - sign(n2) - sign(n3) AS backoffs,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER text
                WHEN n2 > 0 THEN n2 / lag(n1) OVER text
                ELSE greatest(n1, 1) / greatest(n0, 1) END AS ratio
    FROM elsewhere
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (is_unknown) AS n_unknown,
       coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
       pow(10, -avg(log10(ratio * pow(0.4, backoffs)))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
