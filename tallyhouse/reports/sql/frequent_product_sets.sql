-- Every set of two or more products that lies in at least twenty baskets.
WITH RECURSIVE members AS {basket_members},
held (order_id, products) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM held JOIN members USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 20
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS baskets
FROM held
WHERE len(products) > 1
GROUP BY products
