-- The paid orders of all accounts in each cluster.
SELECT cluster_id AS person_id, any_value(cluster_size) AS accounts, count(order_id) AS paid_orders,
       ifnull(sum(total_amount), 0) AS revenue, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       paid_orders > 1 AND paid_orders = count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS hidden_repeater
FROM {duplicate_customer_clusters}
LEFT JOIN (SELECT * FROM {dated_orders} WHERE is_paid) USING (customer_id)
GROUP BY cluster_id
