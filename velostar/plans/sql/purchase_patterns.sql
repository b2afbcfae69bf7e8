SELECT p.product_name AS Product, CAST(count(f.fact_sales_id) AS BIGINT) AS Purchase_Count,
       CAST(sum(f.quantity_sold) AS BIGINT) AS Total_Quantity_Sold,
       CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS Total_Revenue
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.product_name
ORDER BY Total_Quantity_Sold DESC, Total_Revenue DESC, Product NULLS FIRST
LIMIT 10
