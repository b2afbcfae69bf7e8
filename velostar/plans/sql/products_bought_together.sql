, held AS (
  SELECT DISTINCT l.sales_order_id, l.product_id FROM clean_order_lines l JOIN clean_order_headers h USING (sales_order_id)
),
single AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT sales_order_id) FROM held)::DOUBLE / (any_value(sa.orders)::DOUBLE * any_value(sb.orders)) AS lift
FROM held a JOIN held b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
JOIN single sa ON sa.product_id = a.product_id JOIN single sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
