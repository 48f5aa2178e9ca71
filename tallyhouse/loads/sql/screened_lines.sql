-- Each distinct row of the line batch, with the reason to refuse it.
SELECT *, CASE
    WHEN variant_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'null_value'
    WHEN variant_id NOT IN (SELECT id FROM shop_variants)
        OR order_id NOT IN (SELECT id FROM {screened_orders} WHERE reason IS NULL) THEN 'unknown_parent'
    WHEN id IN (SELECT id FROM shop_order_items WHERE order_id NOT IN {cleared_orders}) THEN 'id_taken'
END AS reason
FROM (SELECT *, count(*) AS copies FROM order_item_batch GROUP BY ALL)
