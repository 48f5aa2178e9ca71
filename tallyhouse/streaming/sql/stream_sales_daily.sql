-- Orders and paid revenue per day, over the newest version of each order in the feed.
SELECT (order_date AT TIME ZONE 'UTC')::DATE AS sale_date, count(*) AS orders_count,
       count(*) FILTER (is_paid) AS paid_orders,
       ifnull(sum(total_amount) FILTER (is_paid AND total_amount > 0), 0) AS revenue
FROM (
    SELECT *, status IN ('paid', 'shipped') AS is_paid FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) = 1
)
GROUP BY sale_date
