-- Lines as entered, paid or not, whose variant and product are known.
SELECT product.id AS product_id, product.name AS product_name, category, quantity, total_price
FROM shop_order_items line
JOIN shop_variants variant ON variant.id = line.variant_id
JOIN shop_products product ON product.id = variant.product_id
