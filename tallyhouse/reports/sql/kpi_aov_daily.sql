-- Average paid order value per day.
SELECT sale_date, count(*) AS paid_orders, count(total_amount) AS priced_orders, sum(total_amount) AS revenue,
       revenue::DOUBLE / nullif(priced_orders, 0) AS aov
FROM {dated_orders}
WHERE is_paid
GROUP BY sale_date
