-- Breaches of the constraints that the operational schema declares.
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'shop_customers', 'email', 'not_null', count(*) - count(email) FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'country', 'not_null', count(*) - count(country) FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'age', 'not_null', count(*) - count(age) FROM shop_customers
    UNION ALL SELECT 'shop_variants', 'is_active', 'not_null', count(*) - count(is_active) FROM shop_variants
    UNION ALL SELECT 'shop_customers', 'email', 'unique', count(email) - count(DISTINCT email) FROM shop_customers
    UNION ALL SELECT 'shop_products', 'sku', 'unique', count(sku) - count(DISTINCT sku) FROM shop_products
    UNION ALL SELECT 'shop_variants', 'variant_sku', 'unique', count(*) - count(DISTINCT variant_sku) FROM shop_variants
    UNION ALL SELECT 'shop_customers', 'age', 'range', count(*) FILTER (age < 0) FROM shop_customers
    UNION ALL SELECT 'shop_order_items', 'total_price', 'derived', count(*)
    FROM shop_order_items WHERE total_price <> quantity::DECIMAL(20, 0) * unit_price
) AS checked (table_name, column_name, check_name, violations)
