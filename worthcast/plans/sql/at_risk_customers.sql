-- uses: current_customer_features
SELECT customer_id, recency, monetary_value, tenure_days / (frequency - 1) AS usual_gap,
       recency / usual_gap AS overdue_ratio, row_number() OVER (ORDER BY monetary_value DESC, customer_id) AS priority
FROM current_customer_features
WHERE monetary_value > (SELECT quantile_cont(monetary_value, 0.75) FROM current_customer_features)
      AND frequency >= 2 AND tenure_days >= 1 AND recency * (frequency - 1) > 2 * tenure_days
