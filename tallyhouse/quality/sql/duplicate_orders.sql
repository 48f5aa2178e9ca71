-- Orders that share customer and instant with one of a smaller id.
WITH contents AS (
    SELECT order_id, list_sort(list([variant_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR])) AS lines
    FROM {stg_order_items}
    GROUP BY order_id
)
SELECT order_id, first(order_id) OVER twins AS original_id, customer_id, order_date, status, total_amount,
       total_amount IS NOT DISTINCT FROM first(total_amount) OVER twins AS same_total,
       lines IS NOT DISTINCT FROM first(lines) OVER twins AS same_lines
FROM {stg_orders}
LEFT JOIN contents USING (order_id)
WINDOW twins AS (PARTITION BY customer_id, order_date ORDER BY order_id)
QUALIFY order_id > original_id
