-- The newest version of every stored or changed order.
SELECT * EXCLUDE (change_id, extracted_at), change_id AS last_change_id
FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM order_changes)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC NULLS LAST) = 1
