-- The products after their batch has been merged in by sku.
WITH incoming AS (
    SELECT * REPLACE (first(created_at) OVER sent AS created_at), min(batch_seq) OVER sent AS first_seq
    FROM product_batch
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW sent AS (PARTITION BY sku ORDER BY batch_seq)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY batch_seq DESC) = 1
)
SELECT id, id AS prior_id, 'kept' AS action, * EXCLUDE (id) FROM shop_products ANTI JOIN incoming USING (sku)
UNION ALL BY NAME
SELECT id, id AS prior_id, 'updated' AS action, held.created_at, incoming.* EXCLUDE (batch_seq, first_seq, created_at)
FROM shop_products held JOIN incoming ON incoming.sku = held.sku
UNION ALL BY NAME
SELECT (SELECT greatest(max(id), 0) + 1 FROM shop_products)
       + (first_seq - (SELECT min(first_seq) FROM incoming)) AS id,
       'inserted' AS action, * EXCLUDE (batch_seq, first_seq)
FROM incoming ANTI JOIN shop_products USING (sku)
