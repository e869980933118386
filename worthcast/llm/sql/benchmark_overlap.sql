WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
    )
),
positions AS (
    SELECT * EXCLUDE (word),
        list(word) OVER (PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT row_id, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM texts
    )
),
windows AS (SELECT item_id, ahead AS phrase FROM positions WHERE is_item AND (position = 0 OR len(ahead) = 13)),
probes AS (
    SELECT row_id, position, ahead[1:unnest((SELECT list(DISTINCT len(phrase)) FROM windows))] AS phrase
    FROM positions
    WHERE NOT is_item
),
hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_id, item_id, unnest(range(position, position + len(phrase))) AS word
        FROM probes JOIN windows USING (phrase)
    )
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
