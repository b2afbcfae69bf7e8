SELECT Department, Total_Sales_Amount, Total_Quantity_Sold, Total_Orders,
       CAST(CAST(q // 1000000 AS VARCHAR) || '.' || lpad(CAST(q % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(38,6)) AS Average_Sales_Per_Transaction
FROM (
  SELECT e.department AS Department,
         CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS Total_Sales_Amount,
         CAST(sum(f.quantity_sold) AS BIGINT) AS Total_Quantity_Sold,
         CAST(count(f.fact_sales_id) AS BIGINT) AS Total_Orders,
         (CAST(sum(f.total_sales_amount) * 100 AS HUGEINT) * 20000 + count(*)) // (2 * count(*)) AS q
  FROM fact_sales f JOIN dim_employee e ON e.employee_key = f.SalesRepID
  GROUP BY e.department)
