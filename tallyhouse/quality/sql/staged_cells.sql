-- Every value of the five staging tables, as text.
WITH customers AS (SELECT customer_id AS row_id, COLUMNS(*)::VARCHAR FROM {stg_customers}),
     products AS (SELECT product_id AS row_id, COLUMNS(*)::VARCHAR FROM {stg_products}),
     variants AS (SELECT variant_id AS row_id, COLUMNS(*)::VARCHAR FROM {stg_product_variants}),
     placed AS (SELECT order_id AS row_id, COLUMNS(*)::VARCHAR FROM {stg_orders}),
     lines AS (SELECT order_item_id AS row_id, COLUMNS(*)::VARCHAR FROM {stg_order_items})
SELECT 'stg.customers' AS table_name, *
FROM customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
UNION ALL SELECT 'stg.products', * FROM products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
UNION ALL SELECT 'stg.product_variants', *
FROM variants UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
UNION ALL SELECT 'stg.orders', * FROM placed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
UNION ALL SELECT 'stg.order_items', * FROM lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
