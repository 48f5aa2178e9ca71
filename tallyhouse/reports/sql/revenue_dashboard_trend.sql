-- Daily revenue with trailing sums, the month to date, and the same weekday a year earlier.
SELECT *,
       sum(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (ORDER BY sale_date ROWS 27 PRECEDING) AS revenue_28d,
       sum(revenue) OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY sale_date) AS month_to_date,
       lag(revenue, 364) OVER (ORDER BY sale_date) AS revenue_last_year
FROM {calendar_revenue}
