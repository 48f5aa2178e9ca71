-- Size, nulls and extremes of each of the five tables.
WITH cells AS (
    SELECT 'raw.customers' AS asset, id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] AS cell FROM shop_customers
    UNION ALL SELECT 'raw.products', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM shop_products
    UNION ALL SELECT 'raw.product_variants', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM shop_variants
    UNION ALL SELECT 'raw.orders', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM shop_orders
    UNION ALL SELECT 'raw.order_items', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM shop_order_items
)
SELECT asset, count(id) AS row_count, column_count,
       ifnull(sum(len(cell) - list_count(cell)), 0)::BIGINT AS null_cells,
       min(id) AS min_id, max(id) AS max_id, max(created_at) AS last_created_at
FROM (
    VALUES ('raw.customers', 7), ('raw.products', 6), ('raw.product_variants', 11), ('raw.orders', 7),
           ('raw.order_items', 7)
) AS assets (asset, column_count)
LEFT JOIN cells USING (asset)
GROUP BY asset, column_count
