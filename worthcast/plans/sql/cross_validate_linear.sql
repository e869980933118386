-- uses: fold_samples as samples, least_squares
SELECT fit AS fold, train_customers, count(*) AS test_customers, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, 1 - avg(error * error) / var_pop(future_clv_log) AS r2
FROM (SELECT *, intercept + list_dot_product(weights, features) - future_clv_log AS error
      FROM split_customers JOIN least_squares ON split_position % 5 = fit)
GROUP BY ALL
