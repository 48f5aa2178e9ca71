-- The waits between the paid orders of each repeat customer, in days.
SELECT customer_id, count(*) AS paid_orders, max(gap) FILTER (place = 2) / 86400e6 AS first_gap_days,
       sum(gap) / count(gap) / 86400e6 AS mean_gap_days, median(gap) / 86400e6 AS median_gap_days,
       max(gap) / 86400e6 AS max_gap_days
FROM (
    SELECT customer_id, row_number() OVER life AS place,
           epoch_us(order_date) - lag(epoch_us(order_date)) OVER life AS gap
    FROM {customer_purchases}
    WINDOW life AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
GROUP BY customer_id
HAVING paid_orders > 1
