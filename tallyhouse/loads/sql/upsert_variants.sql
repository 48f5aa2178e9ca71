-- The variants after their batch has been merged in by variant sku.
WITH incoming AS (
    SELECT * REPLACE (
        first(product_id) OVER sent AS product_id,
        first(is_active) OVER sent AS is_active,
        first(created_at) OVER sent AS created_at
    ), min(batch_seq) OVER sent AS first_seq
    FROM (SELECT * FROM variant_batch WHERE COLUMNS(* EXCLUDE (color, size)) IS NOT NULL)
    WHERE product_id IN (SELECT id FROM shop_products)
    WINDOW sent AS (PARTITION BY variant_sku ORDER BY batch_seq)
    QUALIFY row_number() OVER (PARTITION BY variant_sku ORDER BY batch_seq DESC) = 1
)
SELECT id, id AS prior_id, 'kept' AS action, * EXCLUDE (id) FROM shop_variants ANTI JOIN incoming USING (variant_sku)
UNION ALL BY NAME
SELECT id, id AS prior_id, 'updated' AS action, held.product_id, held.is_active, held.created_at,
       incoming.* EXCLUDE (batch_seq, first_seq, product_id, is_active, created_at)
FROM shop_variants held JOIN incoming ON incoming.variant_sku = held.variant_sku
UNION ALL BY NAME
SELECT (SELECT greatest(max(id), 0) + 1 FROM shop_variants)
       + (first_seq - (SELECT min(first_seq) FROM incoming)) AS id,
       'inserted' AS action, * EXCLUDE (batch_seq, first_seq)
FROM incoming ANTI JOIN shop_variants USING (variant_sku)
