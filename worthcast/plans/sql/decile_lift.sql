-- uses: predict_linear
SELECT decile, count(*) AS customers, count(*) FILTER (future_clv > 0) AS buyers, sum(future_clv) AS actual_revenue,
       100 * sum(sum(future_clv)) OVER (ORDER BY decile) / nullif(sum(sum(future_clv)) OVER (), 0) AS captured_pct,
       avg(future_clv) / (SELECT nullif(avg(future_clv), 0) FROM predict_linear) AS lift
FROM (SELECT future_clv,
             (1 + 10 * (row_number() OVER (ORDER BY predicted_log DESC, customer_id) - 1) // count(*) OVER ())::INT AS decile
      FROM predict_linear)
GROUP BY decile
