SELECT reps AS Total_Sales_Representatives,
       CASE WHEN reps > 0 THEN CAST(CAST(q // 1000000 AS VARCHAR) || '.' || lpad(CAST(q % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(38,6)) END AS Average_Sales_Per_Employee,
       CASE WHEN reps > 0 THEN CAST(qty // reps AS BIGINT) END AS Average_Quantity_Sold_Per_Employee
FROM (
  SELECT CAST(count(DISTINCT SalesRepID) AS BIGINT) AS reps,
         CAST(sum(quantity_sold) AS BIGINT) AS qty,
         (CAST(sum(total_sales_amount) * 100 AS HUGEINT) * 20000 + count(DISTINCT SalesRepID)) // (2 * greatest(count(DISTINCT SalesRepID), 1)) AS q
  FROM rep_sales)
