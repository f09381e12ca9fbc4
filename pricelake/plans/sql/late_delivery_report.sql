WITH days AS (
SELECT order_id, CAST(order_approved_at AS DATE) AS approved_date,
       CAST(order_delivered_customer_date AS DATE) AS delivered_date,
       CAST(date_diff('day', CAST(order_approved_at AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)
           AS delivery_days
FROM order_headers
)
SELECT order_id, delivery_days,
       CASE WHEN delivery_days IS NULL THEN 'missing' WHEN delivery_days < 0 THEN 'negative' ELSE 'over_100' END
           AS reason
FROM days WHERE delivery_days IS NULL OR delivery_days < 0 OR delivery_days > 100
