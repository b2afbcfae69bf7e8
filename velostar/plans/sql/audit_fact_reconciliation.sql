SELECT s.year, s.month, s.source_quantity, coalesce(f.fact_quantity, 0) AS fact_quantity,
       s.source_amount, CAST(coalesce(f.fact_amount, 0) AS DECIMAL(20,2)) AS fact_amount
FROM (
  SELECT CAST(year(h.order_date) AS INTEGER) AS year, CAST(month(h.order_date) AS INTEGER) AS month,
         CAST(sum(l.order_qty) AS BIGINT) AS source_quantity,
         CAST(sum(l.line_total) AS DECIMAL(38,2)) AS source_amount
  FROM clean_order_lines l JOIN clean_order_headers h ON h.sales_order_id = l.sales_order_id
  GROUP BY 1, 2) s
LEFT JOIN (
  SELECT CAST(order_date_key // 10000 AS INTEGER) AS year, CAST(order_date_key // 100 % 100 AS INTEGER) AS month,
         CAST(sum(quantity_sold) AS BIGINT) AS fact_quantity, sum(total_sales_amount) AS fact_amount
  FROM fact_sales GROUP BY 1, 2) f
ON f.year = s.year AND f.month = s.month
