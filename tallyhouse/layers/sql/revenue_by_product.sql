-- Units and revenue ordered per product.
SELECT product_id, product_name, sum(quantity)::BIGINT AS items_sold, sum(total_price) AS revenue
FROM {ordered_lines}
GROUP BY ALL
