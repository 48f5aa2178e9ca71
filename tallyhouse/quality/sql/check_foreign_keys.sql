-- Rows whose parent is missing, per foreign key.
SELECT child_table, column_name, parent_table, rows_checked, ifnull(len(orphans), 0) AS violations,
       ifnull(len(list_distinct(orphans)), 0) AS missing_keys, violations = 0 AS passed
FROM (
    SELECT 'shop_variants', 'product_id', 'shop_products', count(*),
           list(product_id) FILTER (product_id NOT IN (SELECT id FROM shop_products))
    FROM shop_variants
    UNION ALL
    SELECT 'shop_orders', 'customer_id', 'shop_customers', count(*),
           list(customer_id) FILTER (customer_id NOT IN (SELECT id FROM shop_customers))
    FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', 'order_id', 'shop_orders', count(*),
           list(order_id) FILTER (order_id NOT IN (SELECT id FROM shop_orders))
    FROM shop_order_items
    UNION ALL
    SELECT 'shop_order_items', 'variant_id', 'shop_variants', count(*),
           list(variant_id) FILTER (variant_id NOT IN (SELECT id FROM shop_variants))
    FROM shop_order_items
) AS checked (child_table, column_name, parent_table, rows_checked, orphans)
