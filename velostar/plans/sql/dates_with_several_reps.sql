SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key,
       CAST(count(DISTINCT sales_person_id) AS BIGINT) AS reps, min(sales_person_id) AS smallest_rep
FROM clean_order_headers
WHERE sales_person_id IN (SELECT employee_key FROM dim_employee)
GROUP BY 1 HAVING count(DISTINCT sales_person_id) >= 2
