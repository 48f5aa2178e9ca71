-- The outcomes of a gated run that sees only the orders of April to June 2024 and their lines.
WITH shop_orders AS (
    SELECT * FROM main.shop_orders
    WHERE order_date >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), shop_order_items AS (
    SELECT * FROM main.shop_order_items WHERE order_id IN (SELECT id FROM shop_orders)
)
SELECT * FROM {gated_outcomes}
