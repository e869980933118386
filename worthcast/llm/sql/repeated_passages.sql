WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS MATERIALIZED (
    SELECT row_id, doc_id, unnest(words) AS word, unnest(range(len(words))) AS position, len(words) AS n_words FROM split
),
windows AS (
    SELECT row_id, doc_id, position,
        md5(string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words
    QUALIFY position + 50 <= n_words
),
removed AS (
    SELECT DISTINCT row_id, unnest(range(position, position + 50)) AS position
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM words ANTI JOIN removed USING (row_id, position)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_id)
