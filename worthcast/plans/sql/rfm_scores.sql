-- uses: current_customer_features
SELECT *, concat(r_score, f_score, m_score) AS rfm_code
FROM (SELECT customer_id,
             (4 - len([edge FOR edge IN r_edges IF edge < recency]))::INT AS r_score,
             (1 + len([edge FOR edge IN f_edges IF edge < frequency]))::INT AS f_score,
             (1 + len([edge FOR edge IN m_edges IF edge < monetary_value]))::INT AS m_score
      FROM (SELECT *, quantile_cont(recency, [0.25, 0.5, 0.75]) OVER () AS r_edges,
                   quantile_cont(frequency, [0.25, 0.5, 0.75]) OVER () AS f_edges,
                   quantile_cont(monetary_value, [0.25, 0.5, 0.75]) OVER () AS m_edges
            FROM current_customer_features))
