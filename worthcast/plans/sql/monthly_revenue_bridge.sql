-- uses: customer_months
SELECT month_start, sum(earlier)::DOUBLE AS previous_revenue,
       sum(if(month_start = cohort_month, spent, 0))::DOUBLE AS new_revenue,
       sum(if(month_start > cohort_month AND earlier = 0, spent, 0))::DOUBLE AS returned_revenue,
       sum(if(earlier > 0, greatest(spent - earlier, 0), 0))::DOUBLE AS expansion,
       sum(if(spent > 0, greatest(earlier - spent, 0), 0))::DOUBLE AS contraction,
       sum(if(spent = 0, earlier, 0))::DOUBLE AS lapsed_revenue,
       sum(spent)::DOUBLE AS revenue
FROM (SELECT month_start, cohort_month, coalesce(revenue, 0) AS spent,
             coalesce(lag(revenue) OVER (PARTITION BY customer_id ORDER BY month_start), 0) AS earlier
      FROM customer_months)
GROUP BY month_start
