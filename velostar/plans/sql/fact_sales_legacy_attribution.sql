SELECT * FROM fact_sales_legacy
