-- Paid revenue per month as the raw layer, the staging layer and the sales mart report it.
SELECT *
FROM (
    SELECT month, count(*) AS raw_orders, ifnull(sum(copied.total_amount) FILTER (is_paid), 0) AS raw_paid_total,
           count(*) FILTER (is_paid) AS paid_orders,
           ifnull(sum(staged.total_amount) FILTER (is_paid), 0) AS staged_paid_total
    FROM shop_orders copied
    JOIN {dated_orders} staged ON staged.order_id = copied.id
    GROUP BY month
)
JOIN (
    SELECT date_trunc('month', sale_date)::DATE AS month, ifnull(sum(revenue), 0) AS mart_revenue,
           sum(items_count)::BIGINT AS mart_items
    FROM {mart_sales_daily}
    GROUP BY month
) USING (month)
