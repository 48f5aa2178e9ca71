-- The first ten rows of each mart.
SELECT mart, position::INT AS position, row_key, value::DECIMAL(38, 2) AS value
FROM (
    SELECT 'mart.sales_daily', row_number() OVER (ORDER BY sale_date), sale_date::VARCHAR, revenue
    FROM {mart_sales_daily}
    UNION ALL
    SELECT 'mart.product_performance', row_number() OVER (ORDER BY gross_revenue DESC, product_id),
           product_id::VARCHAR, gross_revenue
    FROM {mart_product_performance}
    UNION ALL
    SELECT 'mart.variant_profitability', row_number() OVER (ORDER BY profit DESC, variant_id),
           variant_id::VARCHAR, profit
    FROM {mart_variant_profitability}
    UNION ALL
    SELECT 'mart.customers_by_age', row_number() OVER (ORDER BY total_customers DESC, age_group),
           age_group, total_customers
    FROM {mart_customers_by_age}
    UNION ALL
    SELECT 'mart.customers_by_country', row_number() OVER (ORDER BY total_customers DESC, country),
           country, total_customers
    FROM {mart_customers_by_country}
) AS ranked (mart, position, row_key, value)
WHERE position <= 10
