-- uses: quantile_segments
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY total DESC, stock_code))::INT AS product_rank,
       stock_code, total::DOUBLE AS revenue, buyers, 100 * total / sum(total) OVER (PARTITION BY segment) AS share_pct
FROM (SELECT segment, stock_code, sum(revenue) AS total, count(DISTINCT customer_id) AS buyers
      FROM dated_lines JOIN quantile_segments USING (customer_id)
      WHERE is_past AND stock_code <> 'SHIP'
      GROUP BY ALL)
QUALIFY product_rank <= 10
