SELECT p.product_name AS Product,
       CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS Total_Sales_Amount,
       CAST(sum(f.quantity_sold) AS BIGINT) AS Total_Quantity_Sold
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.product_name
