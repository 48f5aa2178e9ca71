-- Orders with lines whose total is not the sum of those lines.
SELECT placed.id AS order_id, status, total_amount, count(*) AS line_count, sum(total_price) AS line_total,
       total_amount - line_total AS difference
FROM shop_orders placed
JOIN shop_order_items line ON line.order_id = placed.id
GROUP BY placed.id, status, total_amount
HAVING total_amount IS DISTINCT FROM line_total
