-- Silver rows: priced lines of known orders, with product attributes and every review of the order.
-- The cost share is md5-keyed on the line, its copy number, the review and its copy number.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id) AS line_copy
    FROM order_lines WHERE price IS NOT NULL AND freight_value IS NOT NULL
), reviews AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, review_id) AS review_copy FROM order_reviews
), joined AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           CAST(o.order_approved_at AS DATE) AS order_approved_at, o.order_delivered_carrier_date,
           CAST(o.order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
           o.order_estimated_delivery_date, l.order_item_id, l.product_id, l.seller_id,
           l.shipping_limit_date, CAST(l.price AS FLOAT) AS price, l.freight_value,
           p.product_category_name, p.product_name_lenght, p.product_description_lenght,
           p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
           p.product_width_cm, r.review_id, r.review_score, r.review_comment_title,
           r.review_comment_message, r.review_creation_date, r.review_answer_timestamp,
           CAST(date_diff('day', CAST(o.order_approved_at AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
           CAST(CAST('0x' || substr(md5(concat_ws('|', 'cost', o.order_id,
                CAST(l.order_item_id AS VARCHAR), CAST(l.line_copy AS VARCHAR),
                coalesce(r.review_id, ''), coalesce(CAST(r.review_copy AS VARCHAR), ''))), 1, 8)
                AS BIGINT) AS DOUBLE) / 4294967296.0 * 0.3 + 0.5 AS cost_price_ratio
    FROM order_headers o
    JOIN lines l ON l.order_id = o.order_id
    LEFT JOIN product_catalog p ON p.product_id = l.product_id
    LEFT JOIN reviews r ON r.order_id = o.order_id
)
, silver AS (SELECT *, CAST(price * cost_price_ratio AS FLOAT) AS cost_price FROM joined)
SELECT cost_price, freight_value, price, delivery_days, review_score, product_category_name FROM silver
