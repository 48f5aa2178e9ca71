-- Units per paid order per day.
SELECT sale_date, count(DISTINCT order_id) AS orders_with_items, sum(quantity)::BIGINT AS units,
       units / orders_with_items AS units_per_order
FROM {dated_orders}
JOIN shop_order_items USING (order_id)
WHERE is_paid
GROUP BY sale_date
