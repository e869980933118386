-- uses: split_customers
SELECT customer_id, split_position, is_test, features, future_clv_log AS label
FROM split_customers
