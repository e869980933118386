-- uses: predict_linear
SELECT units, count(*) AS test_customers, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       1 - avg(error * error) / var_pop(actual) AS r2
FROM (SELECT 'currency' AS units, future_clv AS actual, predicted_clv - actual AS error FROM predict_linear
      UNION ALL SELECT 'log', ln(1 + future_clv) AS actual, predicted_log - actual FROM predict_linear)
GROUP BY units
