-- Paid revenue, cost, profit and margin per month.
SELECT month, sum(quantity)::BIGINT AS items_sold, sum(total_price) AS revenue,
       sum(quantity::DECIMAL(20, 0) * manufacturing_price) AS cost, revenue - cost AS profit,
       if(revenue = 0, 0, profit::DOUBLE / revenue::DOUBLE) AS margin_pct
FROM {paid_lines}
GROUP BY month
