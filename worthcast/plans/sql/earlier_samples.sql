-- For each cutoff, the customers as they stood three months before it.
-- uses: rolling_training_tables
SELECT months_back - 3 AS fit, * FROM rolling_training_tables
