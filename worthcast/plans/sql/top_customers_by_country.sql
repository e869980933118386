-- uses: clean_lines
SELECT market AS country, (row_number() OVER (PARTITION BY market ORDER BY total DESC, customer_id))::INT AS country_rank,
       customer_id, total::DOUBLE AS revenue, 100 * total / sum(total) OVER (PARTITION BY market) AS share_pct
FROM (SELECT market, customer_id, sum(revenue) AS total FROM clean_lines GROUP BY ALL)
QUALIFY country_rank <= 10
