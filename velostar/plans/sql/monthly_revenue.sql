SELECT d.year AS Year, d.month AS Month, CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS Total_Revenue
FROM fact_sales f JOIN dim_date d ON d.date_key = f.order_date_key
GROUP BY d.year, d.month
