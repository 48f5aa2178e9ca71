-- Categories ranked by the revenue ordered.
SELECT category, sum(quantity)::BIGINT AS items_sold, sum(total_price) AS revenue,
       (row_number() OVER (ORDER BY revenue DESC, category))::INT AS position
FROM {ordered_lines}
GROUP BY category
