-- The lines of paid orders whose variant and product are known.
SELECT order_id, customer_id, sale_date, month, variant_id, variant_sku, product_id, name AS product_name, category,
       quantity, unit_price, total_price, manufacturing_price, selling_price
FROM {stg_order_items}
JOIN {dated_orders} USING (order_id)
JOIN {stg_product_variants} USING (variant_id)
JOIN {stg_products} USING (product_id)
WHERE is_paid
