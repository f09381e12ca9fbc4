SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT seller_id) AS sellers,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT (lower(CAST(price AS VARCHAR)) = 'nan')) AS priced_lines,
       sum(price) FILTER (WHERE price IS NOT NULL AND NOT (lower(CAST(price AS VARCHAR)) = 'nan')) AS revenue,
       avg(price) FILTER (WHERE price IS NOT NULL AND NOT (lower(CAST(price AS VARCHAR)) = 'nan')) AS mean_price
FROM order_lines GROUP BY product_id
