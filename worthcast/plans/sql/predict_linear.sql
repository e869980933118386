-- uses: baseline_scores
SELECT customer_id, future_clv, predicted_log, predicted_clv FROM baseline_scores WHERE is_test
