-- The sales mart rebuilt from the merged orders, marking the days that a merged order left or reached.
WITH merged AS {ingest_incremental_orders},
touched AS (
    SELECT (order_date AT TIME ZONE 'UTC')::DATE AS sale_date
    FROM (SELECT id, order_date FROM merged UNION ALL SELECT id, order_date FROM shop_orders)
    WHERE id IN (SELECT id FROM merged WHERE action <> 'kept')
)
SELECT *, sale_date IN (SELECT sale_date FROM touched) AS refreshed
FROM (WITH shop_orders AS (SELECT * FROM merged) SELECT * FROM {mart_sales_daily})
