-- Distinct buyers in the 7 and the 30 days up to each day.
WITH paid AS (SELECT * FROM {dated_orders} WHERE is_paid)
SELECT day AS sale_date, count(*) FILTER (paid.sale_date = day) AS paid_orders,
       count(DISTINCT customer_id) FILTER (paid.sale_date > day - 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_30d
FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day FROM paid)
LEFT JOIN paid ON paid.sale_date BETWEEN day - 29 AND day
GROUP BY day
