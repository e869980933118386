-- uses: quantile_segments
SELECT customer_id, predicted_clv, segment, objective, campaign_action
FROM quantile_segments LEFT JOIN segment_actions USING (segment)
