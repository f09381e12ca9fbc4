SELECT request_id, CAST(cost_price AS FLOAT) AS cost_price, freight_value, delivery_days,
       CAST(review_score AS VARCHAR) AS review_score
FROM (SELECT * FROM price_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
