, starts AS (SELECT DISTINCT product_id, start_date, list_price FROM price_history),
marked AS (
  SELECT *, lag(list_price) OVER (PARTITION BY product_id ORDER BY start_date) IS DISTINCT FROM list_price AS changed FROM starts
),
numbered AS (
  SELECT *, sum(changed::INTEGER) OVER (PARTITION BY product_id ORDER BY start_date) AS version FROM marked
),
versions AS (
  SELECT product_id, version::INTEGER AS version, any_value(list_price) AS list_price, min(start_date) AS valid_from
  FROM numbered GROUP BY product_id, version
)
SELECT a.*, b.valid_from AS valid_to
FROM versions a LEFT JOIN versions b ON b.product_id = a.product_id AND b.version = a.version + 1
