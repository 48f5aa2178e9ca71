-- Distinct buyers by month and category, with all subtotals.
SELECT month, category, count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM {paid_lines}
GROUP BY CUBE (month, category)
HAVING line_count > 0
