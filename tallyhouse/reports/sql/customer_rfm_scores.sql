-- Each buyer's fifth by recency, frequency and spend.
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, max(sale_date) AS last_order_day, count(*) AS paid_orders, sum(spend) AS revenue
    FROM {customer_purchases}
    GROUP BY customer_id
)
