SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value
FROM order_headers o JOIN order_lines l ON l.order_id = o.order_id
