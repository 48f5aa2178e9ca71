-- The distinct products on each paid order.
SELECT DISTINCT order_id, product_id FROM {paid_lines}
