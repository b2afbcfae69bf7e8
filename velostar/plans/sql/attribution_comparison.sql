SELECT coalesce(o.SalesRepID, l.SalesRepID) AS SalesRepID,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(20,2)) AS Order_Revenue,
       CAST(coalesce(l.revenue, 0) AS DECIMAL(20,2)) AS Legacy_Revenue,
       CAST(coalesce(o.n, 0) AS BIGINT) AS Order_Rows,
       CAST(coalesce(l.n, 0) AS BIGINT) AS Legacy_Rows
FROM (SELECT SalesRepID, sum(total_sales_amount) AS revenue, count(*) AS n FROM fact_sales GROUP BY 1) o
FULL OUTER JOIN (SELECT SalesRepID, sum(total_sales_amount) AS revenue, count(*) AS n FROM fact_sales_legacy GROUP BY 1) l
ON o.SalesRepID = l.SalesRepID
