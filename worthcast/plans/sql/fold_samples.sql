-- For each fold, the customers outside it.
-- uses: split_customers
SELECT * FROM (SELECT unnest([0, 1, 2, 3, 4]) AS fit, * FROM split_customers) WHERE split_position % 5 <> fit
