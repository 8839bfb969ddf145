WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER reading = 'public'
            AND lead(word, 2) OVER reading = 'license' THEN 'gpl' END AS label
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM docs)
    WINDOW reading AS (PARTITION BY doc ORDER BY place)
), mentions AS (
    SELECT doc, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places WHERE label IS NOT NULL GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN mentions USING (doc)
