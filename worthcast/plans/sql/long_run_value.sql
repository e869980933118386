-- uses: customer_months
WITH RECURSIVE states AS (
    SELECT customer_id, month_start, coalesce(revenue, 0) AS revenue,
           least(6, date_diff('month', max(month_start) FILTER (revenue IS NOT NULL) OVER in_order, month_start)) AS idle
    FROM customer_months
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY month_start)
), moves AS (
    SELECT idle, next_idle, count(*) / sum(count(*)) OVER (PARTITION BY idle) AS share, avg(next_revenue) AS reward
    FROM (SELECT idle, lead(idle) OVER in_order AS next_idle, lead(revenue) OVER in_order AS next_revenue
          FROM states
          WINDOW in_order AS (PARTITION BY customer_id ORDER BY month_start))
    WHERE next_idle IS NOT NULL
    GROUP BY idle, next_idle
), worth(months, idle, amount) AS (
    SELECT 0, idle, 0::DOUBLE FROM range(7) AS all_states(idle)
    UNION ALL
    SELECT (SELECT max(months) + 1 FROM worth), moves.idle, sum(share * (reward + coalesce(amount, 0)))
    FROM moves LEFT JOIN worth ON worth.idle = next_idle
    WHERE (SELECT max(months) FROM worth) < 36
    GROUP BY moves.idle
)
SELECT customer_id, idle::INT AS months_idle, coalesce(max(amount) FILTER (months = 3), 0) AS value_3,
       coalesce(max(amount) FILTER (months = 12), 0) AS value_12, coalesce(max(amount) FILTER (months = 36), 0) AS value_36
FROM states LEFT JOIN worth USING (idle)
WHERE month_start = (SELECT max(month_start) FROM states)
GROUP BY ALL
