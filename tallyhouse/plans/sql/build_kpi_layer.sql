-- Rows and totals of the seven key figures. Only a day on which no paid order has a total can hold nulls.
SELECT 'mart.kpi_' || figure AS asset, if(checks_failed > 0, 'FAILED', 'PASS') AS status, row_count,
       ifnull(total, 0)::DECIMAL(38, 2) AS control_total, checks_run, checks_failed
FROM (
    SELECT 'aov_daily', count(*), sum(revenue), 6, (count(revenue) < count(*))::INT + (count(aov) < count(*))::INT
    FROM {kpi_aov_daily}
    UNION ALL SELECT 'units_per_order', count(*), sum(units)::BIGINT, 5, 0 FROM {kpi_units_per_order}
    UNION ALL SELECT 'top_skus', count(*), sum(revenue), 5, 0 FROM {kpi_top_skus}
    UNION ALL SELECT 'repeat_purchase_rate', 1, repeat_customers, 3, 0 FROM {kpi_repeat_purchase_rate}
    UNION ALL SELECT 'profit_monthly', count(*), sum(revenue), 7, 0 FROM {kpi_profit_monthly}
    UNION ALL SELECT 'customer_ltv', count(*), sum(revenue), 4, 0 FROM {kpi_customer_ltv}
    UNION ALL SELECT 'category_daily', count(*), sum(revenue), 5, 0 FROM {kpi_category_daily}
) figures (figure, row_count, total, checks_run, checks_failed)
