-- Buyers and revenue by the month of a customer's first purchase and the months since.
WITH cohorts AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, sum(spend) AS revenue
    FROM (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM {customer_purchases})
    GROUP BY ALL
)
SELECT cohort_month, months_since, max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers, active_customers / cohort_size AS retention, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size AS cumulative_value
FROM cohorts
