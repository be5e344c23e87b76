-- The 20 best documents for each benchmark item, by BM25 in integers.
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL
            SELECT true, item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS documents, sum(tf) AS length FROM terms WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, tf,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           75 + (25 * sum(tf) OVER (PARTITION BY id) * documents) // length AS norm
    FROM terms, corpus
    WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc_id,
           sum(item.tf * weight * ((1000000000 * held.tf) // (1000 * held.tf + 12 * norm)))::BIGINT AS score
    FROM terms AS item JOIN postings AS held USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
