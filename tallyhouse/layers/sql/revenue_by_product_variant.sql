-- Paid units and revenue per variant.
SELECT variant_id, variant_sku, product_name, sum(quantity)::BIGINT AS items_sold, sum(total_price) AS revenue
FROM {paid_lines}
GROUP BY ALL
