-- The paid orders of staged customers.
SELECT *, ifnull(total_amount, 0) AS spend
FROM {dated_orders}
WHERE is_paid AND customer_id IN (SELECT customer_id FROM {stg_customers})
