-- The orders after the changes of 2025 have been merged in.
SELECT * EXCLUDE (change_id, extracted_at),
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN id IN (SELECT id FROM shop_orders) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (
    SELECT * FROM shop_orders
    UNION ALL BY NAME
    SELECT * FROM order_changes WHERE updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC NULLS LAST) = 1
