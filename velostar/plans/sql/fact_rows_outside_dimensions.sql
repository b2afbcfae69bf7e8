SELECT 'dim_customer' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(coalesce(sum(total_sales_amount), 0) AS DECIMAL(20,2)) AS amount
FROM fact_sales WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)
UNION ALL
SELECT 'dim_product', count(*), CAST(coalesce(sum(total_sales_amount), 0) AS DECIMAL(20,2))
FROM fact_sales WHERE product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL
SELECT 'dim_employee', count(*), CAST(coalesce(sum(total_sales_amount), 0) AS DECIMAL(20,2))
FROM fact_sales WHERE SalesRepID NOT IN (SELECT employee_key FROM dim_employee)
UNION ALL
SELECT 'dim_date', count(*), CAST(coalesce(sum(total_sales_amount), 0) AS DECIMAL(20,2))
FROM fact_sales WHERE order_date_key NOT IN (SELECT date_key FROM dim_date)
