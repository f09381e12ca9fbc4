WITH l AS (SELECT order_id, count(*) AS line_rows FROM order_lines GROUP BY order_id),
     r AS (SELECT order_id, count(*) AS review_rows FROM order_reviews GROUP BY order_id)
SELECT l.order_id, line_rows, review_rows, line_rows * review_rows AS joined_rows
FROM l JOIN r ON r.order_id = l.order_id
WHERE review_rows >= 2 AND l.order_id IN (SELECT order_id FROM order_headers)
