SELECT order_id, count(*) AS lines, count(price) AS priced_lines
FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM order_headers)
GROUP BY order_id
