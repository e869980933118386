-- uses: feed_lines
SELECT * EXCLUDE (is_clean) REPLACE (unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue)
FROM feed_lines
WHERE is_clean
