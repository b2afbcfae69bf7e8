SELECT sales_order_detail_id, sales_order_id, product_id, 'no_header' AS reason
FROM clean_order_lines WHERE sales_order_id NOT IN (SELECT sales_order_id FROM order_headers)
UNION ALL
SELECT sales_order_detail_id, sales_order_id, product_id, 'unknown_product'
FROM clean_order_lines WHERE product_id NOT IN (SELECT product_id FROM products)
