-- Whether each staged row breaks each of the 48 column checks. An empty table gives one row without an id.
WITH declared AS (
    SELECT table_name, check_name, unnest(string_split(column_names, ' ')) AS column_name
    FROM (VALUES
        ('stg.customers', 'not_null', 'customer_id email created_at updated_at'),
        ('stg.customers', 'unique', 'customer_id'),
        ('stg.customers', 'range', 'age'),
        ('stg.products', 'not_null', 'product_id name category sku created_at updated_at'),
        ('stg.products', 'unique', 'product_id sku'),
        ('stg.product_variants', 'not_null', 'variant_id product_id variant_sku manufacturing_price selling_price'),
        ('stg.product_variants', 'not_null', 'stock_quantity is_active created_at updated_at'),
        ('stg.product_variants', 'unique', 'variant_id variant_sku'),
        ('stg.product_variants', 'positive', 'product_id'),
        ('stg.orders', 'not_null', 'order_id customer_id order_date status total_amount'),
        ('stg.orders', 'unique', 'order_id'),
        ('stg.orders', 'positive', 'customer_id'),
        ('stg.orders', 'range', 'total_amount'),
        ('stg.orders', 'accepted_values', 'status'),
        ('stg.order_items', 'not_null', 'order_item_id order_id variant_id quantity unit_price total_price created_at'),
        ('stg.order_items', 'unique', 'order_item_id'),
        ('stg.order_items', 'positive', 'order_id variant_id'),
        ('stg.order_items', 'range', 'quantity unit_price total_price')
    ) AS checks (table_name, check_name, column_names)
)
SELECT table_name, column_name, check_name, row_id, cell, CASE check_name
    WHEN 'not_null' THEN row_id IS NOT NULL AND cell IS NULL
    WHEN 'unique' THEN count(cell) OVER (PARTITION BY table_name, column_name, check_name, cell) > 1
    WHEN 'positive' THEN try_cast(cell AS DOUBLE) <= 0
    WHEN 'range' THEN try_cast(cell AS DOUBLE) < if(column_name = 'quantity', 1, 0)
    WHEN 'accepted_values' THEN cell NOT IN ('pending', 'paid', 'shipped', 'cancelled')
END AS is_broken
FROM declared
LEFT JOIN {staged_cells} USING (table_name, column_name)
