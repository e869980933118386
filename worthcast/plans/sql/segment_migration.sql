-- uses: baseline_tiers, current_tiers
SELECT *, 100 * customers / sum(customers) OVER (PARTITION BY from_segment) AS share_pct
FROM (SELECT coalesce(earlier.segment, 'New') AS from_segment, today.segment AS to_segment, count(*) AS customers
      FROM current_tiers AS today LEFT JOIN baseline_tiers AS earlier USING (customer_id)
      GROUP BY ALL)
