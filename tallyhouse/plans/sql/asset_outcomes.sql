-- Rows and check results of the fifteen assets if all were built, and whether an input of theirs fails.
WITH results AS (
    SELECT table_name AS asset, violations FROM {check_staging_columns}
    UNION ALL SELECT table_name, violations FROM {check_mart_columns}
    UNION ALL SELECT table_name, actual FROM {check_custom_rules}
), assets (asset, layer, row_count, checked_inputs) AS (
    SELECT 'raw.customers', 'raw', count(*), '' FROM shop_customers
    UNION ALL SELECT 'raw.products', 'raw', count(*), '' FROM shop_products
    UNION ALL SELECT 'raw.product_variants', 'raw', count(*), '' FROM shop_variants
    UNION ALL SELECT 'raw.orders', 'raw', count(*), '' FROM shop_orders
    UNION ALL SELECT 'raw.order_items', 'raw', count(*), '' FROM shop_order_items
    UNION ALL SELECT 'stg.customers', 'staging', count(*), '' FROM {stg_customers}
    UNION ALL SELECT 'stg.products', 'staging', count(*), '' FROM {stg_products}
    UNION ALL SELECT 'stg.product_variants', 'staging', count(*), 'products' FROM {stg_product_variants}
    UNION ALL SELECT 'stg.orders', 'staging', count(*), '' FROM {stg_orders}
    UNION ALL SELECT 'stg.order_items', 'staging', count(*), '' FROM {stg_order_items}
    UNION ALL SELECT 'mart.sales_daily', 'mart', count(*), 'orders order_items' FROM {mart_sales_daily}
    UNION ALL SELECT 'mart.product_performance', 'mart', count(*), 'orders order_items products product_variants'
    FROM {mart_product_performance}
    UNION ALL SELECT 'mart.variant_profitability', 'mart', count(*), 'orders order_items products product_variants'
    FROM {mart_variant_profitability}
    UNION ALL SELECT 'mart.customers_by_age', 'mart', count(*), 'customers' FROM {mart_customers_by_age}
    UNION ALL SELECT 'mart.customers_by_country', 'mart', count(*), 'customers' FROM {mart_customers_by_country}
)
SELECT asset, layer, row_count, count(violations)::INT AS checks_run,
       (count(*) FILTER (violations > 0))::INT AS checks_failed, ifnull(sum(violations), 0)::BIGINT AS violations,
       list_has_any(
           string_split(checked_inputs, ' '),
           (SELECT list(replace(asset, 'stg.', '')) FROM results WHERE violations > 0)
       ) IS TRUE AS has_failed_input
FROM assets
LEFT JOIN results USING (asset)
GROUP BY asset, layer, row_count, checked_inputs
