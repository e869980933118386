-- uses: baseline_tiers
SELECT segment, segment_rank, count(customer_id) AS customers,
       100 * count(customer_id) / (SELECT count(*) FROM baseline_tiers) AS share_pct,
       (SELECT any_value(edges) FROM baseline_tiers)[segment_rank] AS lower_edge,
       (SELECT any_value(edges) FROM baseline_tiers)[segment_rank + 1] AS upper_edge
FROM (VALUES ('Low', 1), ('Mid', 2), ('High', 3), ('VIP', 4)) AS tiers(segment, segment_rank)
LEFT JOIN baseline_tiers USING (segment, segment_rank)
GROUP BY segment, segment_rank
