-- Lines, units and amount per hour of entry and category.
SELECT date_trunc('hour', line.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, category,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(total_price) AS amount
FROM {stg_order_items} line
LEFT JOIN {stg_product_variants} USING (variant_id)
LEFT JOIN {stg_products} USING (product_id)
GROUP BY ALL
