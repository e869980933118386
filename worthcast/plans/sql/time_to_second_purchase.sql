-- uses: dated_lines
WITH waits AS (
    SELECT (coalesce(dates[2], (SELECT max(invoice_date)::DATE FROM dated_lines)) - dates[1])::INT AS elapsed_days,
           len(dates) > 1 AS came_back
    FROM (SELECT list_sort(list(DISTINCT invoice_date::DATE)) AS dates FROM dated_lines GROUP BY customer_id)
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY elapsed_days) AS still_away
FROM (SELECT elapsed_days, (sum(count(*)) OVER (ORDER BY elapsed_days DESC))::BIGINT AS at_risk,
             count(*) FILTER (came_back) AS returned, count(*) FILTER (NOT came_back) AS censored
      FROM waits
      GROUP BY elapsed_days)
