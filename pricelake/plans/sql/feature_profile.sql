WITH r AS (SELECT * FROM price_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id, 'Cost Price' AS feature, cost_price AS original_value, CASE WHEN cost_price IS NULL THEN NULL WHEN (lower(CAST(cost_price AS VARCHAR)) = 'nan') THEN cost_price ELSE greatest(0.0, least(cost_price / 500.0, 1.0)) END AS normalized_value FROM r
UNION ALL
SELECT request_id, 'Freight Value' AS feature, freight_value AS original_value, CASE WHEN freight_value IS NULL THEN NULL WHEN (lower(CAST(freight_value AS VARCHAR)) = 'nan') THEN freight_value ELSE greatest(0.0, least(freight_value / 200.0, 1.0)) END AS normalized_value FROM r
UNION ALL
SELECT request_id, 'Delivery Days' AS feature, delivery_days AS original_value, CASE WHEN delivery_days IS NULL THEN NULL WHEN (lower(CAST(delivery_days AS VARCHAR)) = 'nan') THEN delivery_days ELSE greatest(0.0, least(delivery_days / 60.0, 1.0)) END AS normalized_value FROM r
UNION ALL
SELECT request_id, 'Review Score' AS feature, review_score AS original_value, CASE WHEN review_score IS NULL THEN NULL WHEN (lower(CAST(review_score AS VARCHAR)) = 'nan') THEN review_score ELSE greatest(0.0, least(review_score / 5.0, 1.0)) END AS normalized_value FROM r
