-- Both product marts rebuilt after the feeds, with how each row differs from the one before them.
WITH stored AS {product_mart_rows},
     shop_orders AS (SELECT * EXCLUDE (last_change_id, last_run) FROM {ingest_orders_by_delivery}),
     shop_order_items AS (SELECT * EXCLUDE (last_change_id, last_run) FROM {ingest_line_changes})
SELECT rebuilt.*,
       CASE WHEN stored.row_id IS NULL THEN 'inserted'
            WHEN (stored.items_sold, stored.revenue) <> (rebuilt.items_sold, rebuilt.revenue) THEN 'updated'
            ELSE 'kept' END AS action
FROM {product_mart_rows} rebuilt
LEFT JOIN stored ON stored.mart = rebuilt.mart AND stored.row_id = rebuilt.row_id
