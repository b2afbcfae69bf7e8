SELECT * FROM clean_order_lines
