-- Paid units, revenue and average price per product.
SELECT *, if(items_sold = 0, 0, gross_revenue::DOUBLE / items_sold) AS avg_item_price
FROM (
    SELECT product_id, product_name, category, sum(quantity)::BIGINT AS items_sold, sum(total_price) AS gross_revenue
    FROM {paid_lines}
    GROUP BY ALL
)
