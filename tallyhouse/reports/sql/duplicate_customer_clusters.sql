-- The accounts that chains of equal emails, or of equal name, country and age, connect.
WITH RECURSIVE keyed AS (
    SELECT id,
           [translate(trim(email, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')] AS key
    FROM shop_customers WHERE trim(email, ' ' || chr(9)) <> ''
    UNION ALL
    SELECT id, [full_name, trim(country, ' '), age::VARCHAR]
    FROM shop_customers WHERE country IS NOT NULL AND age IS NOT NULL
), links AS (
    SELECT id, min(id) OVER (PARTITION BY key) AS other FROM keyed
), reached (id, origin) AS (
    SELECT id, id FROM shop_customers
    UNION
    SELECT other, origin
    FROM reached JOIN (SELECT id, other FROM links UNION SELECT other, id FROM links) USING (id)
    WHERE other > origin
)
SELECT id AS customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached
GROUP BY id
