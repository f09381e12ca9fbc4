SELECT * FROM order_lines WHERE price IS NOT NULL AND freight_value IS NOT NULL
