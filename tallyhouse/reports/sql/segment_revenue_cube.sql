-- Customers, buyers and revenue by country and age band, with all subtotals.
SELECT country, age_group, count(*) AS customers, count(*) FILTER (value.paid_orders > 0) AS buyers,
       count(*) FILTER (value.paid_orders > 1) AS repeat_customers, sum(value.paid_orders)::BIGINT AS paid_orders,
       sum(value.revenue) AS revenue
FROM {banded_customers}
JOIN {kpi_customer_ltv} AS value USING (customer_id)
GROUP BY CUBE (country, age_group)
HAVING customers > 0
