-- Every line of a known order, with its order, customer and product.
SELECT order_item_id, order_id, sale_date, status, is_paid, customer_id, country, age_group, variant_id, variant_sku,
       product_id, category, quantity, total_price AS revenue,
       (quantity::DECIMAL(20, 0) * manufacturing_price)::DECIMAL(38, 2) AS cost
FROM {stg_order_items}
JOIN {dated_orders} USING (order_id)
LEFT JOIN {banded_customers} USING (customer_id)
LEFT JOIN {stg_product_variants} USING (variant_id)
LEFT JOIN {stg_products} USING (product_id)
