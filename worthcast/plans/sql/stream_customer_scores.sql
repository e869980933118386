-- uses: baseline_tiers, upsert_customer_features
SELECT * EXCLUDE (edges),
       ['Low', 'Mid', 'High', 'VIP'][1 + len([edge FOR edge IN edges[2:4] IF edge < predicted_clv])] AS segment
FROM (SELECT customer_id, last_purchase, tenure_days, frequency, monetary_value, aov,
             exp((SELECT intercept FROM least_squares)
                 + list_dot_product((SELECT weights FROM least_squares),
                                    [1, frequency, monetary_value, aov, tenure_days])) - 1 AS predicted_clv,
             (SELECT any_value(edges) FROM baseline_tiers) AS edges
      FROM upsert_customer_features
      WHERE customer_id IN (SELECT customer_id FROM feed_lines WHERE is_clean AND invoice_date IS NOT NULL))
