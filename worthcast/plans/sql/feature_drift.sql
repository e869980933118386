-- uses: training_table, current_customer_features
WITH cells AS (
    SELECT is_current, unnest(['recency', 'frequency', 'monetary_value', 'aov', 'tenure_days']) AS feature,
           round(unnest([recency, frequency, monetary_value, aov, tenure_days]), 8) AS x
    FROM (SELECT *, false AS is_current FROM training_table
          UNION ALL BY NAME SELECT *, true AS is_current FROM current_customer_features)
), edges AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM cells WHERE NOT is_current GROUP BY feature)
), counts AS (
    SELECT feature, bin_no::INT AS bin_no,
           count(*) FILTER (NOT is_current) AS training_customers, count(*) FILTER (is_current) AS current_customers
    FROM (SELECT feature, unnest(range(1, 11)) AS bin_no FROM edges)
    LEFT JOIN (SELECT feature, is_current, 1 + len([edge FOR edge IN edges.edges IF edge < x]) AS bin_no
               FROM cells JOIN edges USING (feature)) USING (feature, bin_no)
    GROUP BY ALL
)
SELECT * EXCLUDE (was, now), sum((now - was) * ln(now / was)) OVER (PARTITION BY feature) AS psi
FROM (SELECT *, (training_customers + 0.5) / (SELECT count(*) + 5 FROM training_table) AS was,
             (current_customers + 0.5) / (SELECT count(*) + 5 FROM current_customer_features) AS now
      FROM counts)
