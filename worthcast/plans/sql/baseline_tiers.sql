-- All past customers with their tier and the five edges.
-- uses: baseline_scores
SELECT *, ['Low', 'Mid', 'High', 'VIP'][segment_rank] AS segment
FROM (SELECT *, (1 + len([edge FOR edge IN edges[2:4] IF edge < predicted_clv]))::INT AS segment_rank
      FROM (SELECT *, (SELECT quantile_cont(predicted_clv, [0, 0.25, 0.5, 0.75, 1]) FROM baseline_scores) AS edges
            FROM baseline_scores))
