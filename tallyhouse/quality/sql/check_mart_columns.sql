-- Nulls in the required columns of three marts, and repeated variants in the third.
WITH daily AS (SELECT count(*) AS rows_checked, count(COLUMNS(*)) FROM {mart_sales_daily}),
     products AS (SELECT count(*) AS rows_checked, count(COLUMNS(*)) FROM {mart_product_performance}),
     variant_mart AS (SELECT * EXCLUDE (product_name, selling_price_below_cost) FROM {mart_variant_profitability}),
     variants AS (SELECT count(*) AS rows_checked, count(COLUMNS(*)) FROM variant_mart),
     counts AS (
         SELECT 'mart.sales_daily' AS table_name, * FROM daily
         UNION ALL BY NAME SELECT 'mart.product_performance' AS table_name, * FROM products
         UNION ALL BY NAME SELECT 'mart.variant_profitability' AS table_name, * FROM variants
     )
SELECT *, violations = 0 AS passed
FROM (
    SELECT table_name, column_name, 'not_null' AS check_name, rows_checked, rows_checked - filled AS violations
    FROM counts UNPIVOT (filled FOR column_name IN (* EXCLUDE (table_name, rows_checked)))
    UNION ALL
    SELECT 'mart.variant_profitability', 'variant_id', 'unique', count(*), count(*) - count(DISTINCT variant_id)
    FROM variant_mart
)
