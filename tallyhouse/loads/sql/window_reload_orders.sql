-- The orders after November 2024 has been reloaded.
SELECT *, 'kept' AS origin FROM shop_orders WHERE id NOT IN {cleared_orders}
UNION ALL
SELECT id, customer_id, order_date, status, ifnull(total, 0)::DECIMAL(12, 2), created_at, updated_at, 'loaded'
FROM {screened_orders}
LEFT JOIN (SELECT order_id AS id, sum(total_price) AS total FROM {window_reload_items} GROUP BY order_id) USING (id)
WHERE reason IS NULL
