-- Variants of known products, with prices and stock floored at zero.
SELECT id AS variant_id, * EXCLUDE (id) REPLACE (
    greatest(manufacturing_price, 0)::DECIMAL(10, 2) AS manufacturing_price,
    greatest(selling_price, 0)::DECIMAL(10, 2) AS selling_price,
    greatest(stock_quantity, 0) AS stock_quantity,
    is_active IS NOT FALSE AS is_active
)
FROM shop_variants
WHERE product_id IN (SELECT id FROM shop_products)
