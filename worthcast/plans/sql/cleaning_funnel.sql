-- uses: priced_lines
SELECT step, rule_name,
       (SELECT count(*) FROM priced_lines
        WHERE [customer_id IS NULL, starts_with(invoice_no, 'C'),
               coalesce(quantity, 0) <= 0, coalesce(unit_price, 0) <= 0][step]) AS failing_lines,
       (SELECT count(*) FROM priced_lines WHERE broken_rule = step) AS removed_lines,
       (SELECT count(*) FROM priced_lines WHERE coalesce(broken_rule, 5) > step) AS remaining_lines
FROM (VALUES (1, 'missing_customer'), (2, 'cancelled'), (3, 'bad_quantity'), (4, 'bad_price')) AS rules(step, rule_name)
