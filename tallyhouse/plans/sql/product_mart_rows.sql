-- The rows of both product marts in one table.
SELECT mart, row_id, product_id, product_name, category, variant_sku, items_sold, revenue, avg_item_price, cost, profit,
       margin_pct, selling_price_below_cost
FROM (
    SELECT 'mart.product_performance' AS mart, product_id AS row_id, gross_revenue AS revenue, *
    FROM {mart_product_performance}
    UNION ALL BY NAME
    SELECT 'mart.variant_profitability' AS mart, variant_id AS row_id, * FROM {mart_variant_profitability}
)
