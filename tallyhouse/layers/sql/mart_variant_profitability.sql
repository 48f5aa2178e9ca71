-- Paid revenue, cost, profit and margin per variant.
SELECT * EXCLUDE (at_a_loss), revenue - cost AS profit,
       if(revenue = 0, 0, profit::DOUBLE / revenue::DOUBLE) AS margin_pct, at_a_loss AS selling_price_below_cost
FROM (
    SELECT product_name, variant_id, variant_sku, product_id, selling_price < manufacturing_price AS at_a_loss,
           sum(quantity)::BIGINT AS items_sold, sum(total_price) AS revenue,
           sum(quantity::DECIMAL(20, 0) * manufacturing_price) AS cost
    FROM {paid_lines}
    GROUP BY ALL
)
