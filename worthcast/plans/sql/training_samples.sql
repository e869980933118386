-- The customers that the baseline is fitted on.
-- uses: split_customers
SELECT 0 AS fit, * FROM split_customers WHERE NOT is_test
