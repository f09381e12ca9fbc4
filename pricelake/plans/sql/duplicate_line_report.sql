WITH distinct_rows AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, count(*) AS n
    FROM order_lines GROUP BY ALL
)
SELECT order_id, order_item_id, sum(n) AS copies, count(*) AS distinct_rows
FROM distinct_rows GROUP BY order_id, order_item_id HAVING sum(n) > 1
