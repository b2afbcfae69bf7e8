SELECT table_name, row_id, rule, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT 'order_headers' AS table_name, sales_order_id AS row_id, 'null_required' AS rule FROM order_headers
  WHERE sales_order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR modified_date IS NULL
  UNION ALL
  SELECT 'order_headers', sales_order_id, 'ship_before_order' FROM order_headers WHERE ship_date < order_date
  UNION ALL
  SELECT 'order_headers', sales_order_id, 'bad_status' FROM order_headers WHERE status NOT BETWEEN 1 AND 6
  UNION ALL
  SELECT 'order_lines', sales_order_detail_id, 'null_required' FROM order_lines
  WHERE sales_order_id IS NULL OR sales_order_detail_id IS NULL OR product_id IS NULL OR order_qty IS NULL
  UNION ALL
  SELECT 'order_lines', sales_order_detail_id, 'bad_quantity' FROM order_lines WHERE order_qty < 1
  UNION ALL
  SELECT 'order_lines', sales_order_detail_id, 'bad_total' FROM order_lines
  WHERE CAST(line_total AS DECIMAL(38,8))
        <> CAST(order_qty AS DECIMAL(6,0)) * CAST(unit_price AS DECIMAL(18,4)) * CAST(1 - unit_price_discount AS DECIMAL(7,4))
) GROUP BY 1, 2, 3
