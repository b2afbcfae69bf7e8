SELECT CAST(order_date_key // 10000 AS INTEGER) AS Year, CAST(order_date_key // 100 % 100 AS INTEGER) AS Month,
       CAST(order_date_key % 100 AS INTEGER) AS Day,
       CAST(sum(total_sales_amount) AS DECIMAL(20,2)) AS Total_Sales_Amount,
       CAST(sum(quantity_sold) AS BIGINT) AS Total_Quantity_Sold
FROM fact_sales GROUP BY order_date_key
