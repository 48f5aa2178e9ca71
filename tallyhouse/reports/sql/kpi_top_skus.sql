-- The ten skus with the most paid revenue.
SELECT (row_number() OVER (ORDER BY revenue DESC, variant_sku))::INT AS position, *
FROM (
    SELECT variant_sku, sum(quantity)::BIGINT AS items_sold, sum(total_price) AS revenue FROM {paid_lines} GROUP BY ALL
)
QUALIFY position <= 10
