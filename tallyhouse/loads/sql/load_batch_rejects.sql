-- The refused rows of all five batches.
SELECT *
FROM (
    SELECT 'customer_batch' AS batch, batch_seq AS row_id,
           CASE WHEN full_name || email || country || age IS NULL THEN 'null_value'
                WHEN age < 0 THEN 'negative_age' END AS reason,
           count(*) AS copies
    FROM customer_batch GROUP BY ALL
    UNION ALL
    SELECT 'product_batch', batch_seq, if(name || category || sku IS NULL, 'null_value', NULL), count(*)
    FROM product_batch GROUP BY ALL
    UNION ALL
    SELECT 'variant_batch', batch_seq,
           CASE WHEN variant_sku || product_id || manufacturing_price || selling_price || stock_quantity || is_active
                    IS NULL THEN 'null_value'
                WHEN product.id IS NULL THEN 'unknown_parent' END,
           count(*)
    FROM variant_batch LEFT JOIN shop_products product ON product.id = product_id GROUP BY ALL
    UNION ALL SELECT 'order_batch', id, reason, copies FROM {screened_orders}
    UNION ALL SELECT 'order_item_batch', id, reason, copies FROM {screened_lines}
)
WHERE reason IS NOT NULL
