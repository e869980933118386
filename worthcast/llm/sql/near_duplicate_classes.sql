WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT row_id,
        string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM (SELECT row_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS position FROM split)
    QUALIFY position = 0 OR position + 3 <= n_words
),
sizes AS (SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.row_id AS one, b.row_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.row_id = one
    JOIN sizes b ON b.row_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reached AS (
    SELECT row_id, doc_id AS reached_id FROM split
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM split
LEFT JOIN sizes USING (row_id)
JOIN (SELECT row_id, min(reached_id) AS component_id FROM reached GROUP BY row_id) USING (row_id)
