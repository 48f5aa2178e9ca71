-- Variants of known products, with the kind of size that their category calls for.
SELECT variant_id, variant_sku, product_id, category, size, if(category = 'shoes', 'numeric', 'letter') AS expected,
       regexp_full_match(size, if(expected = 'numeric', '\d+', 'S|M|L|XL')) IS FALSE AS is_invalid
FROM {stg_product_variants}
JOIN {stg_products} USING (product_id)
