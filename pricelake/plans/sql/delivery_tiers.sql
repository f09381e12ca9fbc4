SELECT request_id, delivery_days,
       CASE WHEN delivery_days IS NULL THEN NULL WHEN delivery_days <= 5 THEN 'fast'
            WHEN delivery_days <= 10 THEN 'standard' ELSE 'slow' END AS delivery_tier
FROM (SELECT * FROM price_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
