-- The five best products of each month and category.
WITH ranked AS (
    SELECT month, category, product_id, sum(quantity)::BIGINT AS items_sold, sum(total_price) AS revenue,
           (row_number() OVER (PARTITION BY month, category ORDER BY revenue DESC, product_id))::INT AS position,
           sum(revenue) OVER (PARTITION BY month, category) AS total
    FROM {paid_lines}
    GROUP BY month, category, product_id
)
SELECT ranked.month, ranked.category, ranked.position, ranked.product_id, ranked.items_sold, ranked.revenue,
       if(ranked.total = 0, 0, ranked.revenue::DOUBLE / ranked.total::DOUBLE) AS revenue_share,
       earlier.position AS previous_position
FROM ranked
LEFT JOIN ranked earlier ON earlier.product_id = ranked.product_id AND earlier.month = ranked.month - INTERVAL 1 MONTH
WHERE ranked.position <= 5
