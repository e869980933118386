-- uses: earlier_samples as samples, least_squares
SELECT months_back, train_customers, count(*) AS test_customers, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, 1 - avg(error * error) / var_pop(future_clv_log) AS r2, avg(error) AS bias
FROM (SELECT *, intercept + list_dot_product(weights, [recency, frequency, monetary_value, aov, tenure_days])
                - future_clv_log AS error
      FROM rolling_training_tables JOIN least_squares ON months_back = fit)
GROUP BY ALL
