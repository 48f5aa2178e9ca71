-- Orders and paid revenue for every day from the first order to the last.
WITH placed AS {dated_orders}
SELECT sale_date, count(order_id) AS orders_count, ifnull(sum(total_amount) FILTER (is_paid), 0) AS revenue
FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM placed)
LEFT JOIN placed USING (sale_date)
GROUP BY sale_date
