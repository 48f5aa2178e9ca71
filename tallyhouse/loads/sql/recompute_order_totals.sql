-- The orders after those of 2024 have been totalled from their lines.
SELECT * EXCLUDE (total) REPLACE (ifnull(total, total_amount) AS total_amount),
       total IS NOT NULL AND total IS DISTINCT FROM total_amount AS changed
FROM (
    SELECT *, (
        SELECT sum(total_price)::DECIMAL(12, 2) FROM shop_order_items
        WHERE order_id = placed.id AND year(placed.order_date AT TIME ZONE 'UTC') = 2024
    ) AS total
    FROM shop_orders placed
)
