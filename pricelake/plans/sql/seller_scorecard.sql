WITH line AS (
    SELECT DISTINCT order_id, order_item_id, seller_id, price, freight_value FROM order_lines SEMI JOIN order_headers USING (order_id)
), amounts AS (
    SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
           sum(CASE WHEN lower(CAST(price AS VARCHAR)) <> 'nan' THEN price END) AS revenue,
           sum(CASE WHEN lower(CAST(freight_value AS VARCHAR)) <> 'nan' THEN freight_value END) AS freight
    FROM line GROUP BY seller_id
), seller_order AS (
    SELECT DISTINCT seller_id, order_id FROM line
), delivery AS (
    SELECT seller_id,
           avg(date_diff('day', CAST(order_approved_at AS DATE), CAST(order_delivered_customer_date AS DATE))) AS mean_delivery_days,
           avg(CAST(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS INTEGER)) AS late_share
    FROM seller_order JOIN order_headers USING (order_id) GROUP BY seller_id
), review AS (
    SELECT DISTINCT order_id, review_id, TRY_CAST(trim(review_score) AS DOUBLE) AS score FROM order_reviews
), scores AS (
    SELECT seller_id, avg(score) AS mean_review_score
    FROM seller_order JOIN review USING (order_id) WHERE score BETWEEN 1 AND 5 GROUP BY seller_id
)
SELECT seller_id, lines, orders, revenue, freight, mean_delivery_days, late_share, mean_review_score
FROM amounts LEFT JOIN delivery USING (seller_id) LEFT JOIN scores USING (seller_id)
