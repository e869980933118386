-- uses: training_samples as samples, least_squares
SELECT unnest(['intercept', 'recency', 'frequency', 'monetary_value', 'aov', 'tenure_days']) AS term,
       unnest([intercept] || weights) AS coefficient
FROM least_squares
