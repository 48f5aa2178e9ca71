-- Five percent of the variants, chosen with seed 42, given a size of the wrong kind.
SELECT variant_id, category, old_size,
       CASE WHEN NOT injected THEN old_size
            WHEN category = 'shoes' THEN ['S', 'M', 'L', 'XL'][1 + (variant_id % 4 + 4) % 4]
            ELSE (36 + 2 * ((variant_id % 5 + 5) % 5))::VARCHAR END AS size,
       injected
FROM (
    SELECT variant.id AS variant_id, category, size AS old_size,
           product.id IS NOT NULL
           AND ((variant.id::HUGEINT * 7919 + 42 * 104729) % 10000 + 10000) % 10000 < 500 AS injected
    FROM shop_variants variant
    LEFT JOIN shop_products product ON product.id = variant.product_id
)
