-- uses: customer_months
SELECT month_start, count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (was_active IS NULL) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (is_active AND NOT was_active) AS returned_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM (SELECT month_start, revenue IS NOT NULL AS is_active,
             lag(revenue IS NOT NULL) OVER (PARTITION BY customer_id ORDER BY month_start) AS was_active
      FROM customer_months)
GROUP BY month_start
