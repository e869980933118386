-- uses: feed_lines
SELECT invoice_date::DATE AS sales_day, coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS country,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(revenue)::DOUBLE AS revenue
FROM feed_lines
WHERE is_clean AND sent_at <= invoice_date + INTERVAL 168 HOUR
GROUP BY ALL
