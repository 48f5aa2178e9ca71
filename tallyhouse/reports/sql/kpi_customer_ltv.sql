-- Every staged customer's paid orders, revenue, and first and last purchase.
SELECT customer_id, count(order_id) AS paid_orders, ifnull(sum(spend), 0) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {stg_customers}
LEFT JOIN {customer_purchases} USING (customer_id)
GROUP BY customer_id
