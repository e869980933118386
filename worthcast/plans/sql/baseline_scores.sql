-- All past customers with the baseline's prediction.
-- uses: training_samples as samples, least_squares
SELECT *, exp(predicted_log) - 1 AS predicted_clv
FROM (SELECT *, (SELECT intercept FROM least_squares)
                + list_dot_product((SELECT weights FROM least_squares), features) AS predicted_log
      FROM split_customers)
