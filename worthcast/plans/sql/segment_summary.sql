-- uses: baseline_tiers
SELECT segment, segment_rank, avg(predicted_clv) AS predicted_clv, avg(frequency) AS frequency,
       avg(monetary_value) AS monetary_value, avg(recency) AS recency
FROM (VALUES ('Low', 1), ('Mid', 2), ('High', 3), ('VIP', 4)) AS tiers(segment, segment_rank)
LEFT JOIN baseline_tiers USING (segment, segment_rank)
GROUP BY ALL
