-- Amounts go through text so that they are rounded as they were written, not as doubles.
SELECT * REPLACE (
    order_item_id::SMALLINT AS order_item_id,
    try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price,
    try_cast(freight_value::VARCHAR AS DECIMAL(10, 2)) AS freight_value
)
FROM raw_order_items
