SELECT * FROM clean_order_headers
WHERE sales_order_id IN (SELECT fact_sales_id FROM legacy_step2 WHERE SalesRepID IS NULL)
