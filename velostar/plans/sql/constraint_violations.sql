SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'dim_date' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM dim_date
  UNION ALL SELECT 'dim_date', 'duplicate_key', (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customer', 'null_key', count(*) FILTER (WHERE customer_key IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'duplicate_key', (SELECT count(*) FROM (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customer', 'too_long:customer_name', count(*) FILTER (WHERE length(customer_name) > 100) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'too_long:address', count(*) FILTER (WHERE length(address) > 255) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'too_long:city', count(*) FILTER (WHERE length(city) > 100) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'too_long:state', count(*) FILTER (WHERE length(state) > 50) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'too_long:country', count(*) FILTER (WHERE length(country) > 50) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'too_long:phone', count(*) FILTER (WHERE length(phone) > 20) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'too_long:email', count(*) FILTER (WHERE length(email) > 100) FROM dim_customer
  UNION ALL SELECT 'dim_product', 'null_key', count(*) FILTER (WHERE product_key IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_product', 'duplicate_key', (SELECT count(*) FROM (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_product', 'too_long:product_name', count(*) FILTER (WHERE length(product_name) > 100) FROM dim_product
  UNION ALL SELECT 'dim_product', 'too_long:product_category', count(*) FILTER (WHERE length(product_category) > 50) FROM dim_product
  UNION ALL SELECT 'dim_product', 'too_long:product_subcategory', count(*) FILTER (WHERE length(product_subcategory) > 50) FROM dim_product
  UNION ALL SELECT 'dim_product', 'too_long:product_description', count(*) FILTER (WHERE length(product_description) > 255) FROM dim_product
  UNION ALL SELECT 'dim_employee', 'null_key', count(*) FILTER (WHERE employee_key IS NULL) FROM dim_employee
  UNION ALL SELECT 'dim_employee', 'duplicate_key', (SELECT count(*) FROM (SELECT employee_key FROM dim_employee WHERE employee_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_employee', 'too_long:employee_name', count(*) FILTER (WHERE length(employee_name) > 255) FROM dim_employee
  UNION ALL SELECT 'dim_employee', 'too_long:job_title', count(*) FILTER (WHERE length(job_title) > 100) FROM dim_employee
  UNION ALL SELECT 'dim_employee', 'too_long:department', count(*) FILTER (WHERE length(department) > 100) FROM dim_employee
  UNION ALL SELECT 'fact_sales', 'null_key', count(*) FILTER (WHERE fact_sales_id IS NULL) FROM fact_sales
  UNION ALL SELECT 'fact_sales', 'duplicate_key', (SELECT count(*) FROM (SELECT fact_sales_id FROM fact_sales WHERE fact_sales_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_sales', 'too_long:SalesRepName', count(*) FILTER (WHERE length(SalesRepName) > 255) FROM fact_sales
)
