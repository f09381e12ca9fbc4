SELECT l.*, r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
       r.review_creation_date, r.review_answer_timestamp
FROM order_lines l LEFT JOIN order_reviews r ON r.order_id = l.order_id
