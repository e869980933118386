-- The training table with each customer's place in the shuffled order and side of the split.
-- uses: training_table
SELECT *, row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id) AS split_position,
       split_position <= ceil(count(*) OVER () / 5) AS is_test,
       [recency, frequency, monetary_value, aov, tenure_days] AS features
FROM training_table
