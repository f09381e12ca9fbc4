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
SELECT request_id,
       printf('R$ %.2f', CASE WHEN abs(price) < 1e15 THEN floor(price * 100 + 0.5) / 100 ELSE price END) AS price_text,
       printf('R$ %.2f', CASE WHEN abs(gross_profit) < 1e15 THEN floor(gross_profit * 100 + 0.5) / 100 ELSE gross_profit END) AS profit_text,
       printf('R$ %.2f', CASE WHEN abs(price_per_day) < 1e15 THEN floor(price_per_day * 100 + 0.5) / 100 ELSE price_per_day END) AS per_day_text,
       CASE WHEN delivery_days IS NULL OR (lower(CAST(delivery_days AS VARCHAR)) = 'nan') OR isinf(delivery_days) THEN NULL
            ELSE printf('%d days', CAST(trunc(delivery_days) AS BIGINT)) END AS days_text,
       printf('%.1f/5', CASE WHEN abs(review_score) < 1e15 THEN floor(review_score * 10 + 0.5) / 10 ELSE review_score END) AS score_text,
       CASE WHEN NOT (price <= 0) THEN printf('%.1f%%', CASE WHEN abs(profit_margin) < 1e15 THEN floor(profit_margin * 10 + 0.5) / 10 ELSE profit_margin END) END AS margin_text
FROM derived
