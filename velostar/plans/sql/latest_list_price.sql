SELECT product_id, start_date, end_date, list_price, modified_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY modified_date DESC, list_price ASC, start_date ASC) AS _rn
  FROM price_history) WHERE _rn = 1
