-- Products under the warehouse's column names.
SELECT id AS product_id, * EXCLUDE (id) FROM shop_products
