, starts AS (SELECT DISTINCT product_id, start_date, list_price FROM price_history),
periods AS (
  SELECT *, (SELECT min(n.start_date) FROM starts n WHERE n.product_id = s.product_id AND n.start_date > s.start_date) AS next_start
  FROM starts s
),
sales AS (
  SELECT l.product_id, h.order_date, l.order_qty, l.line_total
  FROM clean_order_lines l JOIN clean_order_headers h USING (sales_order_id)
),
span AS (
  SELECT date_trunc('day', min(order_date))::TIMESTAMP AS first, date_trunc('day', max(order_date))::TIMESTAMP + INTERVAL 1 DAY AS last FROM sales
),
bounded AS (
  SELECT p.*, greatest(start_date, first) AS begin_at, least(coalesce(next_start, last), last) AS end_at FROM periods p, span
),
totals AS (
  SELECT b.product_id, b.start_date, b.list_price, epoch_us(b.end_at - b.begin_at) / 86400e6 AS observed_days,
         coalesce(sum(s.order_qty), 0)::BIGINT AS quantity, coalesce(sum(s.line_total), 0)::DECIMAL(38,6) AS revenue
  FROM bounded b LEFT JOIN sales s ON s.product_id = b.product_id AND s.order_date >= b.begin_at AND s.order_date < b.end_at
  WHERE b.begin_at < b.end_at
  GROUP BY ALL
),
daily AS (SELECT *, quantity / observed_days AS daily_quantity FROM totals)
SELECT *, list_price::DOUBLE / nullif(lag(list_price::DOUBLE) OVER w, 0) AS price_ratio,
       daily_quantity / nullif(lag(daily_quantity) OVER w, 0) AS volume_ratio
FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY start_date)
