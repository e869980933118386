-- uses: clean_lines
SELECT * EXCLUDE (market) REPLACE (unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue)
FROM clean_lines
