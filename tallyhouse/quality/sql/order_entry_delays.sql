-- Each month's orders by the calendar days from their date to the entry of their last part.
WITH completed AS (
    SELECT order_id, (max(created_at) AT TIME ZONE 'UTC')::DATE AS complete_day
    FROM (SELECT order_id, created_at FROM shop_order_items UNION ALL SELECT id, created_at FROM shop_orders)
    GROUP BY order_id
), delays AS (
    SELECT month, greatest(complete_day - sale_date, 0)::INT AS days_late, count(*) AS orders_count,
           ifnull(sum(total_amount) FILTER (is_paid), 0) AS revenue
    FROM {dated_orders}
    JOIN completed USING (order_id)
    GROUP BY ALL
)
SELECT *, sum(orders_count) OVER (PARTITION BY month ORDER BY days_late)
          / sum(orders_count) OVER (PARTITION BY month) AS share_complete
FROM delays
