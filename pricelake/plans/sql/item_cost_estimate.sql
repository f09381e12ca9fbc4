WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id) AS line_copy
    FROM order_lines WHERE price IS NOT NULL AND freight_value IS NOT NULL
), drawn AS (
    SELECT order_id, order_item_id, CAST(price AS FLOAT) AS price,
           CAST(CAST('0x' || substr(md5(concat_ws('|', 'cost', order_id, CAST(order_item_id AS VARCHAR),
                CAST(line_copy AS VARCHAR))), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 * 0.3 + 0.5
               AS cost_price_ratio
    FROM lines
)
SELECT order_id, order_item_id, price, cost_price_ratio, CAST(price * cost_price_ratio AS FLOAT) AS cost_price
FROM drawn
