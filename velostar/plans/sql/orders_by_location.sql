SELECT c.city AS City, c.state AS State, c.country AS Country,
       CAST(count(f.fact_sales_id) AS BIGINT) AS TotalOrders,
       CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS TotalSales
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.city, c.state, c.country
