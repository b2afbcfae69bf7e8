SELECT c.country AS Region, r.employee_name AS Sales_Representative,
       CAST(sum(r.total_sales_amount) AS DECIMAL(20,2)) AS Total_Sales_Amount,
       CAST(sum(r.quantity_sold) AS BIGINT) AS Total_Quantity_Sold
FROM rep_sales r JOIN dim_customer c ON c.customer_key = r.customer_key
GROUP BY c.country, r.employee_name
