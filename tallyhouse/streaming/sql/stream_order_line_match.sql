-- Each order against the lines entered within an hour after it.
SELECT placed.id AS order_id, count(line.id) AS lines_in_time, ifnull(sum(total_price), 0) AS line_total,
       (total_amount = line_total) IS TRUE AS total_matches
FROM shop_orders placed
LEFT JOIN shop_order_items line
    ON line.order_id = placed.id AND epoch_us(line.created_at) - epoch_us(placed.created_at) BETWEEN 0 AND 3600e6
GROUP BY placed.id, total_amount
