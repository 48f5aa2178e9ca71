-- Orders per month and status.
SELECT month, count(*) AS orders_count,
       count(*) FILTER (status = 'pending') AS pending, count(*) FILTER (status = 'paid') AS paid,
       count(*) FILTER (status = 'shipped') AS shipped, count(*) FILTER (status = 'cancelled') AS cancelled,
       orders_count - pending - paid - shipped - cancelled AS other_status, cancelled / orders_count AS cancel_rate
FROM {dated_orders}
GROUP BY month
