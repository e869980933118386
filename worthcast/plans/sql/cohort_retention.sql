-- uses: customer_months
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size AS value_per_customer
FROM (SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS month_offset, count(*) AS cohort_size,
             count(revenue) AS active_customers, 100 * count(revenue) / count(*) AS retention_pct,
             coalesce(sum(revenue), 0)::DOUBLE AS revenue
      FROM customer_months
      GROUP BY ALL)
