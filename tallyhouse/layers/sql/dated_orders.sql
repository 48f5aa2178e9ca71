-- Staged orders with their UTC day and month, and whether they were paid.
SELECT *, (order_date AT TIME ZONE 'UTC')::DATE AS sale_date, date_trunc('month', sale_date)::DATE AS month,
       status IN ('paid', 'shipped') AS is_paid
FROM {stg_orders}
