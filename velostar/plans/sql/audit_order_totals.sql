SELECT * FROM (
  SELECT h.sales_order_id, h.sub_total,
         CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(19,4)) AS line_sum,
         CAST(count(l.sales_order_detail_id) AS BIGINT) AS line_count
  FROM clean_order_headers h LEFT JOIN clean_order_lines l ON l.sales_order_id = h.sales_order_id
  GROUP BY h.sales_order_id, h.sub_total)
WHERE sub_total <> line_sum
