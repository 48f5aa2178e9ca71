-- The share of buyers with more than one paid order.
SELECT count(*) FILTER (paid_orders > 1) AS repeat_customers, count(*) FILTER (paid_orders > 0) AS buyers,
       if(buyers = 0, 0, repeat_customers / buyers) AS rate
FROM {kpi_customer_ltv}
