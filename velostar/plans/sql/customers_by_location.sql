SELECT City, State, Country, NumberOfCustomers, TotalSales,
       CAST(CAST(q // 1000000 AS VARCHAR) || '.' || lpad(CAST(q % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(38,6)) AS AvgSalesPerCustomer
FROM (
  SELECT c.city AS City, c.state AS State, c.country AS Country,
         CAST(count(DISTINCT f.customer_key) AS BIGINT) AS NumberOfCustomers,
         CAST(sum(f.total_sales_amount) AS DECIMAL(20,2)) AS TotalSales,
         (CAST(sum(f.total_sales_amount) * 100 AS HUGEINT) * 20000 + count(*)) // (2 * count(*)) AS q
  FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
  GROUP BY c.city, c.state, c.country)
