-- Paid revenue per day by order totals, by all lines, and by the lines of catalogued variants.
WITH paid AS (SELECT * FROM {dated_orders} WHERE is_paid)
SELECT sale_date, ifnull(by_orders, 0) AS order_revenue, ifnull(by_lines, 0) AS line_revenue,
       ifnull(by_catalog, 0) AS catalog_revenue, order_revenue - line_revenue AS header_gap,
       line_revenue - catalog_revenue AS orphan_gap, orders_without_lines
FROM (
    SELECT sale_date, sum(total_amount) AS by_orders,
           count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_order_items)) AS orders_without_lines
    FROM paid GROUP BY sale_date
)
LEFT JOIN (
    SELECT sale_date, sum(total_price) AS by_lines FROM paid JOIN {stg_order_items} USING (order_id) GROUP BY sale_date
) USING (sale_date)
LEFT JOIN (SELECT sale_date, sum(total_price) AS by_catalog FROM {paid_lines} GROUP BY sale_date) USING (sale_date)
