-- uses: training_table
SELECT customer_id, recency, tenure_days, frequency, monetary_value, aov
FROM training_table
ORDER BY customer_id
LIMIT 5
