-- uses: baseline_tiers
SELECT customer_id, predicted_clv, segment, segment_rank FROM baseline_tiers
