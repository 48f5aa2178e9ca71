-- The newest version of each line, unless that is a deletion. Changes written before the copy are ignored.
SELECT * EXCLUDE (change_id, updated_at, is_deleted, extracted_at), change_id AS last_change_id,
       CASE WHEN extracted_at >= TIMESTAMPTZ '2025-01-21 00:00:00+00' THEN 3
            WHEN extracted_at >= TIMESTAMPTZ '2025-01-11 00:00:00+00' THEN 2
            WHEN change_id IS NOT NULL THEN 1 END AS last_run
FROM (
    SELECT * FROM main.shop_order_items
    UNION ALL BY NAME
    SELECT * FROM order_item_changes WHERE least(updated_at, extracted_at) >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
    AND is_deleted IS NOT TRUE
