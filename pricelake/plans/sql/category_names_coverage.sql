WITH missing AS (
    SELECT * FROM product_catalog
    WHERE product_category_name IS NOT NULL
      AND product_category_name NOT IN (SELECT product_category_name FROM category_names)
), per_product AS (
    SELECT product_id, count(*) AS line_count FROM order_lines GROUP BY product_id
)
SELECT m.product_category_name, count(*) AS products, CAST(coalesce(sum(p.line_count), 0) AS BIGINT) AS lines
FROM missing m LEFT JOIN per_product p ON p.product_id = m.product_id
GROUP BY m.product_category_name
