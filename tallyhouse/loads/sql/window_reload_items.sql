-- The lines after November 2024 has been reloaded.
SELECT *, 'kept' AS origin FROM shop_order_items WHERE order_id NOT IN {cleared_orders}
UNION ALL
SELECT id, order_id, variant_id, quantity, unit_price, (quantity * unit_price)::DECIMAL(12, 2), created_at, 'loaded'
FROM {screened_lines}
WHERE reason IS NULL
