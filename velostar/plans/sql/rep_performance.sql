SELECT Sales_Representative, JobTitle, Total_Sales_Amount, Total_Quantity_Sold,
       CAST(CAST(q // 1000000 AS VARCHAR) || '.' || lpad(CAST(q % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(38,6)) AS Average_Sales_Per_Transaction,
       Total_Orders
FROM (
  SELECT employee_name AS Sales_Representative, job_title AS JobTitle,
         CAST(sum(total_sales_amount) AS DECIMAL(20,2)) AS Total_Sales_Amount,
         CAST(sum(quantity_sold) AS BIGINT) AS Total_Quantity_Sold,
         (CAST(sum(total_sales_amount) * 100 AS HUGEINT) * 20000 + count(*)) // (2 * count(*)) AS q,
         CAST(count(fact_sales_id) AS BIGINT) AS Total_Orders
  FROM rep_sales GROUP BY employee_name, job_title)
