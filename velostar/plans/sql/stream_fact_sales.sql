SELECT order_date, order_date_key, customer_key, product_key, total_sales_amount, quantity_sold,
       coalesce(order_rep, 0) AS SalesRepID
FROM fact_grain
