, customers AS (
  SELECT h.customer_id, max(h.order_date)::DATE AS last_order_day, count(DISTINCT h.sales_order_id) AS order_count,
         sum(l.line_total)::DECIMAL(38,6) AS total_spent
  FROM clean_order_headers h JOIN clean_order_lines l USING (sales_order_id)
  GROUP BY h.customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM customers
