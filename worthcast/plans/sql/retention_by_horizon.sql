-- uses: dated_lines
WITH horizons AS (
    SELECT months::INT AS horizon_months, (SELECT max(invoice_date) FROM dated_lines) - to_months(months::INT) AS cutoff_date
    FROM range(1, 13) AS steps(months)
), past_customers AS (
    SELECT horizon_months, customer_id, sum(revenue) FILTER (invoice_date >= cutoff_date) AS later_revenue
    FROM (SELECT *, unnest(range(1, 13)) AS horizon_months FROM dated_lines) JOIN horizons USING (horizon_months)
    GROUP BY ALL
    HAVING bool_or(invoice_date < cutoff_date)
)
SELECT horizons.horizon_months, cutoff_date, count(customer_id) AS customers, count(later_revenue) AS retained,
       100 * retained / nullif(customers, 0) AS retention_pct,
       coalesce(sum(later_revenue), 0) / nullif(customers, 0) AS mean_future_clv
FROM horizons LEFT JOIN past_customers USING (horizon_months)
GROUP BY horizons.horizon_months, cutoff_date
