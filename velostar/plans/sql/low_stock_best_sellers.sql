SELECT p.product_name AS Product, CAST(sum(f.quantity_sold) AS BIGINT) AS TotalQuantitySold,
       CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS TotalSales, i.quantity AS CurrentStock
FROM fact_sales f
JOIN dim_product p ON p.product_key = f.product_key
JOIN inventory i ON i.product_id = p.product_key
GROUP BY p.product_name, i.quantity
HAVING sum(f.quantity_sold) > 300 AND i.quantity <= 10
