-- uses: product_pairs
WITH partners AS (
    SELECT * FROM (SELECT code_a AS source, code_b AS stock_code, baskets FROM product_pairs
                   UNION ALL SELECT code_b, code_a, baskets FROM product_pairs)
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY baskets DESC, stock_code) <= 10
), owned AS (
    SELECT DISTINCT customer_id, stock_code FROM clean_lines
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code))::INT AS offer_rank,
       stock_code, score
FROM (SELECT customer_id, partners.stock_code, sum(baskets)::BIGINT AS score
      FROM owned JOIN partners ON source = owned.stock_code
      GROUP BY ALL) AS candidates
ANTI JOIN owned USING (customer_id, stock_code)
QUALIFY offer_rank <= 3
