-- Lines priced at least five times above or below the lower median of their variant's positive prices.
SELECT id AS order_item_id, order_id, variant_id, unit_price, usual_price,
       unit_price::DOUBLE / usual_price::DOUBLE AS price_ratio,
       (quantity * (unit_price - usual_price)::DECIMAL(20, 2))::DECIMAL(38, 2) AS excess
FROM shop_order_items
LEFT JOIN (
    SELECT variant_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS usual_price
    FROM shop_order_items
    WHERE unit_price > 0
    GROUP BY variant_id
) USING (variant_id)
WHERE unit_price <= 0 OR unit_price >= 5 * usual_price OR 5 * unit_price <= usual_price
