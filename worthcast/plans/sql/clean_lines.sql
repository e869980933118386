-- The clean history with exact revenue.
-- uses: priced_lines
SELECT * EXCLUDE (broken_rule), quantity * unit_price AS revenue,
       coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS market
FROM priced_lines
WHERE broken_rule IS NULL
