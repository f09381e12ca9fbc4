SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM order_lines WHERE product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY product_id
