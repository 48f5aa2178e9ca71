-- Three counts that should be zero.
SELECT *, 0::BIGINT AS expected, actual = 0 AS passed
FROM (
    SELECT 'stg.product_variants' AS table_name, 'variant_sizes' AS check_name, count(*) AS actual
    FROM {bad_variant_rows}
    UNION ALL
    SELECT 'mart.sales_daily', 'revenue_non_negative', count(*) FILTER (revenue < 0) FROM {mart_sales_daily}
    UNION ALL
    SELECT 'mart.product_performance', 'no_negative_prices', count(*) FILTER (gross_revenue < 0 OR avg_item_price < 0)
    FROM {mart_product_performance}
)
