-- How long each active variant's stock lasts at its rate of sale in the last quarter of 2024.
SELECT variant_id, stock_quantity,
       (stock_quantity::DECIMAL(20, 0) * manufacturing_price)::DECIMAL(38, 2) AS stock_value,
       ifnull(units, 0)::BIGINT AS recent_units, stock_quantity::BIGINT * 92 / nullif(recent_units, 0) AS days_of_cover,
       last_sold_day
FROM {stg_product_variants}
LEFT JOIN (
    SELECT variant_id, sum(quantity) FILTER (month BETWEEN DATE '2024-10-01' AND DATE '2024-12-01') AS units,
           max(sale_date) AS last_sold_day
    FROM {paid_lines}
    WHERE quantity > 0
    GROUP BY variant_id
) USING (variant_id)
WHERE is_active
