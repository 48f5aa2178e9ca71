-- The report of the mart layer, with a control total for each mart.
SELECT asset, if(checks_failed > 0, 'FAILED', 'PASS') AS status, row_count,
       ifnull(total, 0)::DECIMAL(38, 2) AS control_total, checks_run, checks_failed
FROM {asset_outcomes}
JOIN (
    SELECT 'mart.sales_daily' AS asset, sum(revenue) AS total FROM {mart_sales_daily}
    UNION ALL SELECT unnest(['mart.product_performance', 'mart.variant_profitability']), sum(total_price)
    FROM {paid_lines}
    UNION ALL SELECT unnest(['mart.customers_by_age', 'mart.customers_by_country']), count(*) FROM {stg_customers}
) USING (asset)
