SELECT c.customer_name AS Customer_Name, c.city AS City, c.state AS State, c.country AS Country,
       CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS Total_Spent,
       CAST(count(f.fact_sales_id) AS BIGINT) AS Total_Orders
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_name, c.city, c.state, c.country
ORDER BY Total_Spent DESC, Customer_Name NULLS FIRST, City NULLS FIRST, State NULLS FIRST, Country NULLS FIRST
LIMIT 10
