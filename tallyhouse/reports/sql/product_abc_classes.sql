-- Products by paid revenue, classed at 80 and 95 percent of the total.
SELECT product_id, revenue, position, if(total = 0, 0, so_far::DOUBLE / total::DOUBLE) AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(total_price) AS revenue FROM {paid_lines} GROUP BY product_id)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
