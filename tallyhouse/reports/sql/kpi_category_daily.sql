-- Paid units and revenue per day and category.
SELECT sale_date, category, sum(quantity)::BIGINT AS items_sold, sum(total_price) AS revenue
FROM {paid_lines}
GROUP BY ALL
