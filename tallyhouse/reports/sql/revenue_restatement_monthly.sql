-- Each month's revenue in five states of the orders, from the copy to the merged table, and the steps between them.
WITH merged AS {ingest_incremental_orders}, states AS (
    SELECT 0 AS step, order_date, status, total_amount FROM shop_orders
    UNION ALL SELECT 1, old.order_date, merged.status, old.total_amount FROM shop_orders old JOIN merged USING (id)
    UNION ALL SELECT 2, old.order_date, merged.status, merged.total_amount FROM shop_orders old JOIN merged USING (id)
    UNION ALL SELECT 3, order_date, status, total_amount FROM merged WHERE action <> 'inserted'
    UNION ALL SELECT 4, order_date, status, total_amount FROM merged
), amounts AS (
    SELECT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month, step,
           if(status IN ('paid', 'shipped'), greatest(total_amount, 0), 0) AS amount
    FROM states
)
SELECT month, sum(if(step = 0, amount, 0)) AS reported,
       sum(if(step = 4, amount, 0)) - sum(if(step = 3, amount, 0)) AS new_orders,
       sum(if(step = 1, amount, 0)) - sum(if(step = 0, amount, 0)) AS status_changes,
       sum(if(step = 2, amount, 0)) - sum(if(step = 1, amount, 0)) AS repricing,
       sum(if(step = 3, amount, 0)) - sum(if(step = 2, amount, 0)) AS redating,
       sum(if(step = 4, amount, 0)) AS restated
FROM amounts
GROUP BY month
