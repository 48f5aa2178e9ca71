-- Order lines with both prices floored at zero.
SELECT id AS order_item_id, * EXCLUDE (id) REPLACE (
    greatest(unit_price, 0)::DECIMAL(10, 2) AS unit_price,
    greatest(total_price, 0)::DECIMAL(12, 2) AS total_price
)
FROM shop_order_items
