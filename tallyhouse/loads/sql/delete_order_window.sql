-- What deleting the orders of November 2024 takes from the orders and from their lines.
WITH deleted AS (SELECT order_id FROM {dated_orders} WHERE month = DATE '2024-11-01')
SELECT 'orders' AS table_name, count(order_id) AS rows_deleted, count(*) - rows_deleted AS rows_left
FROM shop_orders LEFT JOIN deleted ON order_id = id
UNION ALL
SELECT 'order_items', count(deleted.order_id), count(*) - count(deleted.order_id)
FROM shop_order_items line LEFT JOIN deleted ON deleted.order_id = line.order_id
