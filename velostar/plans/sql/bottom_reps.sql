SELECT employee_name AS Sales_Representative, CAST(sum(total_sales_amount) AS DECIMAL(20,2)) AS Total_Sales_Amount,
       CAST(count(fact_sales_id) AS BIGINT) AS Total_Orders
FROM rep_sales GROUP BY employee_name
ORDER BY Total_Sales_Amount ASC, Sales_Representative NULLS FIRST
LIMIT 4
