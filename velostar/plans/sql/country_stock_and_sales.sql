SELECT c.country AS Region, p.product_name AS Product, i.quantity AS StockAvailable,
       CAST(sum(f.quantity_sold) AS BIGINT) AS TotalQuantitySold,
       CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS TotalSales
FROM fact_sales f
JOIN dim_product p ON p.product_key = f.product_key
JOIN inventory i ON i.product_id = p.product_key
JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.country, p.product_name, i.quantity
