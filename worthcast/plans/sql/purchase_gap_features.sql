-- uses: dated_lines
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap)::DOUBLE AS median_gap,
       stddev_pop(gap) AS stddev_gap, max(gap) AS max_gap, arg_max(gap, bought_on) AS last_gap
FROM (SELECT *, (bought_on - lag(bought_on) OVER (PARTITION BY customer_id ORDER BY bought_on))::INT AS gap
      FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS bought_on FROM dated_lines WHERE is_past))
GROUP BY customer_id
