WITH asked AS (
    SELECT *, CASE WHEN abs(asking_price) < 1e15 THEN floor(asking_price * 100 + 0.5) / 100
                   ELSE asking_price END AS price
    FROM (SELECT * FROM price_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1) WHERE asking_price IS NOT NULL
), figures AS (
    SELECT *, price - cost_price - freight_value AS gross_profit FROM asked
), derived AS (
    SELECT *,
           CASE WHEN price IS NULL OR gross_profit IS NULL THEN NULL
                WHEN price > 0 AND NOT (lower(CAST(price AS VARCHAR)) = 'nan') THEN gross_profit / price * 100 ELSE 0.0 END AS profit_margin,
           CASE WHEN price IS NULL OR delivery_days IS NULL THEN NULL
                ELSE price / greatest(delivery_days, 1.0) END AS price_per_day,
           gross_profit < 0 AS is_loss
    FROM figures
)
SELECT seller_id, count(*) AS requests, count(*) FILTER (WHERE is_loss) AS loss_requests,
       count(*) FILTER (WHERE is_loss) / count(*) AS loss_share
FROM derived WHERE is_loss IS NOT NULL GROUP BY seller_id
