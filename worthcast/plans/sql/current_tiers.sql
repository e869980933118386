-- Today's features scored by the baseline and tiered at their own quartiles.
-- uses: baseline_scores, current_customer_features
WITH scores AS (
    SELECT *, exp(predicted_log) - 1 AS predicted_clv
    FROM (SELECT customer_id,
                 (SELECT intercept FROM least_squares)
                 + list_dot_product((SELECT weights FROM least_squares),
                                    [recency, frequency, monetary_value, aov, tenure_days]) AS predicted_log
          FROM current_customer_features)
)
SELECT *, ['Low', 'Mid', 'High', 'VIP'][1 + len([edge FOR edge IN edges IF edge < predicted_clv])] AS segment
FROM (SELECT *, (SELECT quantile_cont(predicted_clv, [0.25, 0.5, 0.75]) FROM scores) AS edges FROM scores)
