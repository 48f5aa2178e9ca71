-- Each distinct row of the order batch, with the reason to refuse it for November 2024.
SELECT *, CASE
    WHEN customer_id IS NULL OR order_date IS NULL OR status IS NULL THEN 'null_value'
    WHEN strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') <> '2024-11' THEN 'outside_window'
    WHEN customer_id NOT IN (SELECT id FROM shop_customers) THEN 'unknown_parent'
    WHEN id IN (SELECT order_id FROM {dated_orders} WHERE month <> DATE '2024-11-01') THEN 'id_taken'
END AS reason
FROM (SELECT *, count(*) AS copies FROM order_batch GROUP BY ALL)
