-- Orders, lines and paid revenue per day.
SELECT sale_date, count(*) AS orders_count,
       sum((SELECT count(*) FROM shop_order_items line WHERE line.order_id = placed.order_id))::BIGINT AS items_count,
       sum(if(is_paid, total_amount, 0))::DECIMAL(38, 2) AS revenue
FROM {dated_orders} placed
GROUP BY sale_date
