-- The counts after a whole load. No variant can belong to a product that the same load inserted.
WITH november AS (
    SELECT id FROM {window_reload_orders} WHERE strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') = '2024-11'
)
SELECT 'customers' AS measure, NULL::VARCHAR AS category, count(*) AS value FROM {upsert_customers}
UNION ALL SELECT 'products', NULL, count(*) FROM {upsert_products}
UNION ALL SELECT 'variants', NULL, count(*) FROM {upsert_variants}
UNION ALL SELECT 'orders', NULL, count(*) FROM november
UNION ALL SELECT 'items', NULL, count(*) FROM {window_reload_items} WHERE order_id IN (SELECT id FROM november)
UNION ALL
SELECT 'invalid_sizes', category,
       count(*) FILTER (NOT regexp_full_match(size, if(category = 'shoes', '\d+', 'S|M|L|XL')))
FROM {upsert_variants} variant
JOIN {upsert_products} product ON product.prior_id = variant.product_id
GROUP BY category
