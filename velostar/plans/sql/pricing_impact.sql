SELECT p.product_name AS Product, p.price AS ProductPrice, CAST(sum(f.quantity_sold) AS BIGINT) AS TotalQuantitySold,
       CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS TotalSales
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.product_name, p.price
