-- What became of the orders that were entered in each week, which begins on Monday.
WITH milestones AS (
    SELECT min(created_at) AS entered_at,
           min(updated_at) FILTER (status IN ('paid', 'shipped')) AS paid_at,
           min(updated_at) FILTER (status = 'shipped') AS shipped_at,
           min(updated_at) FILTER (status = 'cancelled') AS cancelled_at
    FROM order_changes
    GROUP BY id
)
SELECT date_trunc('week', entered_at AT TIME ZONE 'UTC')::DATE AS week, count(*) AS entered, count(paid_at) AS paid,
       count(shipped_at) AS shipped, count(cancelled_at) AS cancelled,
       count(*) FILTER (cancelled_at > paid_at) AS cancelled_after_payment,
       avg(epoch_us(paid_at) - epoch_us(entered_at)) FILTER (entered_at <= paid_at) / 3.6e9 AS hours_to_pay,
       avg(epoch_us(shipped_at) - epoch_us(paid_at)) / 3.6e9 AS hours_to_ship
FROM milestones
WHERE entered_at >= (SELECT min(updated_at) FROM order_changes)
GROUP BY week
