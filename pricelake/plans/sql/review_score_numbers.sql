SELECT review_score, CASE WHEN regexp_matches(regexp_replace(review_score, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score_number, count(*) AS reviews
FROM order_reviews GROUP BY review_score
