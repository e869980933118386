-- One linear model per fit in samples, by Gauss-Jordan elimination of the covariance matrix.
WITH RECURSIVE cells AS (
    SELECT fit, customer_id, unnest(range(6)) AS i,
           unnest([recency, frequency, monetary_value, aov, tenure_days, future_clv_log]) AS x
    FROM samples
), sweep(fit, step, i, j, cell) AS (
    SELECT fit, 0, a.i, b.i, covar_pop(a.x, b.x)
    FROM cells AS a JOIN cells AS b USING (fit, customer_id)
    WHERE a.i < 5
    GROUP BY fit, a.i, b.i
    UNION ALL
    SELECT fit, step + 1, i, j, if(i = step, cell / lead_cell, cell - in_lead_column * in_lead_row / lead_cell)
    FROM (SELECT *, max(cell) FILTER (i = step AND j = step) OVER (PARTITION BY fit) AS lead_cell,
                 max(cell) FILTER (j = step) OVER (PARTITION BY fit, i) AS in_lead_column,
                 max(cell) FILTER (i = step) OVER (PARTITION BY fit, j) AS in_lead_row
          FROM sweep
          WHERE step < 5)
)
SELECT fit, any_value(size) AS train_customers, list(cell ORDER BY i) FILTER (i < 5) AS weights,
       sum(if(i = 5, mean, -cell * mean)) AS intercept
FROM (SELECT fit, i, avg(x) AS mean, count(*) AS size FROM cells GROUP BY ALL)
LEFT JOIN (SELECT fit, i, cell FROM sweep WHERE step = 5 AND j = 5) USING (fit, i)
GROUP BY fit
