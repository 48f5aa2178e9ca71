-- The newest version of each order among the copy and the deliveries of 2025, and the run that brought it.
SELECT * EXCLUDE (change_id, extracted_at), change_id AS last_change_id,
       CASE WHEN extracted_at >= TIMESTAMPTZ '2025-01-21 00:00:00+00' THEN 3
            WHEN extracted_at >= TIMESTAMPTZ '2025-01-11 00:00:00+00' THEN 2
            WHEN change_id IS NOT NULL THEN 1 END AS last_run
FROM (
    SELECT * FROM main.shop_orders
    UNION ALL BY NAME
    SELECT * FROM order_changes WHERE extracted_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC NULLS LAST) = 1
