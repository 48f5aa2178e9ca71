-- The report of a run that leaves its bad rows out. A variant goes with its product.
WITH as_copied AS {warehouse_run_gated}, at_fault AS {quarantine_bad_rows}, bad AS (
    SELECT table_name, row_id FROM at_fault
    UNION
    SELECT 'stg.product_variants', id FROM main.shop_variants
    WHERE product_id IN (SELECT row_id FROM at_fault WHERE table_name = 'stg.products')
), shop_products AS (
    FROM main.shop_products ANTI JOIN (FROM bad WHERE table_name = 'stg.products') ON row_id = id
), shop_customers AS (
    FROM main.shop_customers ANTI JOIN (FROM bad WHERE table_name = 'stg.customers') ON row_id = id
), shop_variants AS (
    FROM main.shop_variants ANTI JOIN (FROM bad WHERE table_name = 'stg.product_variants') ON row_id = id
), shop_orders AS (
    FROM main.shop_orders ANTI JOIN (FROM bad WHERE table_name = 'stg.orders') ON row_id = id
), shop_order_items AS (
    FROM main.shop_order_items ANTI JOIN (FROM bad WHERE table_name = 'stg.order_items') ON row_id = id
)
SELECT * FROM as_copied WHERE layer = 'raw'
UNION ALL
SELECT * FROM {warehouse_run_gated} WHERE layer <> 'raw'
UNION ALL
SELECT 'quarantine.' || staged, 'quarantine', 'PASS', count(row_id), 0, 0
FROM unnest(['customers', 'products', 'product_variants', 'orders', 'order_items']) AS tables (staged)
LEFT JOIN bad ON table_name = 'stg.' || staged
GROUP BY staged
