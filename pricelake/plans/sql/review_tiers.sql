SELECT request_id, review_score,
       CASE WHEN review_score IS NULL THEN NULL WHEN review_score >= 4.5 AND NOT (lower(CAST(review_score AS VARCHAR)) = 'nan') THEN 'excellent'
            WHEN review_score >= 3.5 AND NOT (lower(CAST(review_score AS VARCHAR)) = 'nan') THEN 'good' ELSE 'low' END AS review_tier
FROM (SELECT * FROM price_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
