-- uses: dated_lines
WITH cutoffs AS (
    SELECT months_back, latest - to_months(months_back) AS cutoff_date,
           if(months_back = 3, 'infinity'::TIMESTAMP, latest - to_months(months_back - 3)) AS label_end
    FROM (SELECT unnest([3, 6, 9, 12]) AS months_back, (SELECT max(invoice_date) FROM dated_lines) AS latest)
), features AS (
    SELECT months_back, cutoff_date, customer_id,
           1 + date_sub('day', max(invoice_date), max(max(invoice_date)) OVER (PARTITION BY months_back)) AS recency,
           date_sub('day', min(invoice_date), max(invoice_date)) AS tenure_days,
           count(DISTINCT invoice_no) AS frequency,
           sum(revenue)::DOUBLE AS monetary_value,
           monetary_value / count(*) AS aov
    FROM cutoffs JOIN dated_lines ON invoice_date < cutoff_date
    GROUP BY months_back, cutoff_date, customer_id
), earned AS (
    SELECT months_back, customer_id, sum(revenue)::DOUBLE AS revenue
    FROM cutoffs JOIN dated_lines ON invoice_date >= cutoff_date AND invoice_date < label_end
    GROUP BY ALL
)
SELECT features.*, coalesce(revenue, 0) AS future_clv, ln(1 + coalesce(revenue, 0)) AS future_clv_log
FROM features LEFT JOIN earned USING (months_back, customer_id)
