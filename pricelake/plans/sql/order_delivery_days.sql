SELECT order_id, CAST(order_approved_at AS DATE) AS approved_date,
       CAST(order_delivered_customer_date AS DATE) AS delivered_date,
       CAST(date_diff('day', CAST(order_approved_at AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)
           AS delivery_days
FROM order_headers
