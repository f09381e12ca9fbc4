WITH checked AS (SELECT *, list_filter([
           CASE WHEN cost_price IS NULL OR (lower(CAST(cost_price AS VARCHAR)) = 'nan') OR cost_price < 0.01 THEN 'cost_price' END,
           CASE WHEN freight_value IS NULL OR (lower(CAST(freight_value AS VARCHAR)) = 'nan') OR NOT (freight_value BETWEEN 0 AND 200)
                THEN 'freight_value' END,
           CASE WHEN delivery_days IS NULL OR (lower(CAST(delivery_days AS VARCHAR)) = 'nan') OR NOT (delivery_days BETWEEN 0 AND 60)
                     OR delivery_days <> floor(delivery_days) THEN 'delivery_days' END,
           CASE WHEN review_score IS NULL OR (lower(CAST(review_score AS VARCHAR)) = 'nan') OR NOT (review_score BETWEEN 1 AND 5)
                THEN 'review_score' END], lambda x: x IS NOT NULL) AS errors FROM (SELECT * FROM price_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1))
SELECT request_id, seller_id, product_id, sent_at, cost_price, freight_value, delivery_days, review_score,
       asking_price, errors
FROM checked WHERE len(errors) > 0
