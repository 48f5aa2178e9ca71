-- Malformed skus and emails, and implausible ages.
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'stg.products', 'sku', 'regex', count(*)
    FROM {stg_products} WHERE NOT regexp_full_match(sku, 'SKU-\d{4}-[A-Z]{2}')
    UNION ALL
    SELECT 'stg.product_variants', 'variant_sku', 'regex', count(*)
    FROM {stg_product_variants} WHERE NOT regexp_full_match(variant_sku, 'VAR-\d{4}-[A-Z]{2}')
    UNION ALL
    SELECT 'stg.customers', 'email', 'regex', count(*)
    FROM {stg_customers} WHERE email NOT LIKE '_%@_%._%' OR email LIKE '%@%@%' OR regexp_matches(email, '[ \t\r\n]')
    UNION ALL
    SELECT 'stg.customers', 'age', 'range', count(*) FROM {stg_customers} WHERE age NOT BETWEEN 0 AND 100
) AS checked (table_name, column_name, check_name, violations)
