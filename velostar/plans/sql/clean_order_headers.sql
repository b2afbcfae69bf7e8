SELECT * FROM clean_order_headers
