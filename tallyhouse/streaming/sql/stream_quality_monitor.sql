-- Bad and late changes per day of delivery.
SELECT (extracted_at AT TIME ZONE 'UTC')::DATE AS extract_day, count(*) AS rows_received,
       count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (total_amount IS NULL) AS null_totals,
       count(DISTINCT change_id) FILTER (total_amount < 0) AS negative_totals,
       count(DISTINCT change_id) FILTER (odd_status) AS bad_statuses,
       count(DISTINCT change_id) FILTER (customer_id <= 0) AS bad_customers,
       count(DISTINCT change_id) FILTER (
           total_amount IS NULL OR total_amount < 0 OR odd_status OR customer_id <= 0
       ) AS bad_changes,
       count(DISTINCT change_id) FILTER (epoch_us(extracted_at) - epoch_us(updated_at) > 86400e6) AS late_changes
FROM (SELECT *, status NOT IN ('pending', 'paid', 'shipped', 'cancelled') AS odd_status FROM order_changes)
GROUP BY extract_day
