SELECT d.year AS Year, d.quarter AS Quarter, CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS Total_Revenue,
       CAST(sum(f.quantity_sold) AS BIGINT) AS Total_Quantity_Sold
FROM fact_sales f JOIN dim_date d ON d.date_key = f.order_date_key
GROUP BY d.year, d.quarter
