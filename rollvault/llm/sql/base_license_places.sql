WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(list_transform(range(len(words)), lambda i: CASE
        WHEN words[i + 1:i + 2] = ['mit', 'license'] THEN 'mit'
        WHEN words[i + 1:i + 2] = ['apache', 'license'] THEN 'apache'
        WHEN words[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl' END)) AS label
    FROM texts
)
SELECT texts.doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places ON places.doc_id = texts.doc_id AND label IS NOT NULL
GROUP BY texts.doc_id, len(words)
