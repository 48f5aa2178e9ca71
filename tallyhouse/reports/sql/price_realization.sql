-- The prices paid for each product, against its list price and cost.
SELECT product_id, count(*) AS line_count, sum(total_price) AS revenue,
       sum(quantity::DECIMAL(20, 0) * selling_price) AS list_value,
       revenue::DOUBLE / nullif(list_value, 0)::DOUBLE AS realization,
       count(*) FILTER (unit_price < selling_price) AS discounted_lines,
       count(*) FILTER (unit_price < manufacturing_price) AS lines_below_cost,
       median(unit_price::DECIMAL(14, 4))::DOUBLE AS median_unit_price
FROM {paid_lines}
WHERE quantity > 0
GROUP BY product_id
