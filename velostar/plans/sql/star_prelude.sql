-- The star derived from the raw tables, stated directly: every combination is built and
-- ranked, every report joins the whole fact. DuckDB dialect; raw tables are views by name.
WITH
clean_order_headers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) AS _rn
    FROM order_headers) WHERE _rn = 1
),
clean_order_lines AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id) AS _rn
    FROM order_lines) WHERE _rn = 1
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         d AS full_date,
         CAST(day(d) AS INTEGER) AS day,
         CAST(month(d) AS INTEGER) AS month,
         CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
         CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) // 7 + 1 AS INTEGER) AS week
  FROM (SELECT CAST(generate_series AS DATE) AS d
        FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY))
),
employee_stints AS (
  SELECT * FROM (
    SELECT business_entity_id, first_name, last_name, job_title, hire_date,
           unnest(department_history) AS s
    FROM employees) WHERE s.end_date IS NULL
),
dim_employee AS (
  SELECT business_entity_id AS employee_key, first_name || ' ' || last_name AS employee_name,
         job_title, s.department_name AS department, hire_date
  FROM employee_stints
  UNION ALL
  SELECT CAST(0 AS BIGINT), 'Unknown', 'Sales Representative', CAST(NULL AS VARCHAR), CAST(NULL AS DATE)
),
person_phones AS (
  SELECT business_entity_id, unnest(phones) AS p FROM persons
),
customer_combos AS (
  SELECT b.customer_id AS customer_key,
         pe.first_name || ' ' || pe.last_name AS customer_name,
         a.address_line1 AS address, a.city, sp.name AS state, sp.country_name AS country,
         ph.p.phone_number AS phone, em.email_address AS email,
         em.modified_date AS email_modified, a.address_id
  FROM buyers b
  JOIN persons pe ON pe.business_entity_id = b.person_id
  JOIN email_addresses em ON em.business_entity_id = pe.business_entity_id
  JOIN person_phones ph ON ph.business_entity_id = pe.business_entity_id
  JOIN addresses a ON a.business_entity_id = pe.business_entity_id
  JOIN state_provinces sp ON sp.state_province_id = a.state_province_id
),
dim_customer AS (
  SELECT customer_key, customer_name, address, city, state, country, phone, email FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_key
              ORDER BY email_modified DESC, email ASC NULLS FIRST, phone ASC NULLS FIRST, address_id ASC) AS _rn
    FROM customer_combos) WHERE _rn = 1
),
product_texts AS (
  SELECT product_id, unnest(descriptions) AS d FROM products
),
product_combos AS (
  SELECT p.product_id AS product_key, p.name AS product_name, p.category_name AS product_category,
         p.subcategory_name AS product_subcategory, CAST(ph.list_price AS DECIMAL(10,2)) AS price,
         t.d.description AS product_description,
         ph.modified_date AS price_modified, ph.list_price AS raw_price, t.d.description_id AS text_id
  FROM products p
  JOIN price_history ph ON ph.product_id = p.product_id
  JOIN product_texts t ON t.product_id = p.product_id
  WHERE p.product_subcategory_id IS NOT NULL AND rtrim(t.d.culture_id) = 'en'
),
dim_product AS (
  SELECT product_key, product_name, product_category, product_subcategory, price, product_description FROM (
    SELECT *, row_number() OVER (PARTITION BY product_key
              ORDER BY price_modified DESC, raw_price ASC, text_id ASC) AS _rn
    FROM product_combos) WHERE _rn = 1
),
fact_grain AS (
  SELECT h.order_date,
         CAST(year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date) AS INTEGER) AS order_date_key,
         h.customer_id AS customer_key, l.product_id AS product_key,
         CAST(sum(l.line_total) AS DECIMAL(10,2)) AS total_sales_amount,
         CAST(sum(l.order_qty) AS INTEGER) AS quantity_sold,
         min(h.sales_person_id) AS order_rep
  FROM clean_order_lines l JOIN clean_order_headers h ON h.sales_order_id = l.sales_order_id
  GROUP BY h.order_date, h.customer_id, l.product_id
),
fact_numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY order_date, customer_key, product_key) AS BIGINT) AS fact_sales_id, *
  FROM fact_grain
),
employee_names AS (
  SELECT employee_key, min(employee_name) AS employee_name FROM dim_employee GROUP BY employee_key
),
fact_undefaulted AS (
  SELECT f.fact_sales_id, f.order_date_key, f.customer_key, f.product_key, f.total_sales_amount,
         f.quantity_sold, f.order_rep AS SalesRepID, n.employee_name AS SalesRepName, f.order_date
  FROM fact_numbered f LEFT JOIN employee_names n ON n.employee_key = f.order_rep
),
fact_sales AS (
  SELECT f.fact_sales_id, f.order_date_key, f.customer_key, f.product_key, f.total_sales_amount,
         f.quantity_sold, coalesce(f.order_rep, 0) AS SalesRepID, n.employee_name AS SalesRepName
  FROM fact_numbered f LEFT JOIN employee_names n ON n.employee_key = coalesce(f.order_rep, 0)
),
rep_days AS (
  SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key,
         min(sales_person_id) AS rep
  FROM clean_order_headers
  WHERE sales_person_id IN (SELECT employee_key FROM dim_employee)
  GROUP BY 1
),
legacy_step2 AS (
  SELECT f.fact_sales_id, f.order_date_key, f.customer_key, f.product_key, f.total_sales_amount,
         f.quantity_sold,
         CASE WHEN h.sales_order_id IS NOT NULL THEN h.sales_person_id ELSE d.rep END AS SalesRepID
  FROM fact_numbered f
  LEFT JOIN rep_days d ON d.order_date_key = f.order_date_key
  LEFT JOIN clean_order_headers h ON h.sales_order_id = f.fact_sales_id
),
fact_sales_legacy AS (
  SELECT l.fact_sales_id, l.order_date_key, l.customer_key, l.product_key, l.total_sales_amount,
         l.quantity_sold, coalesce(l.SalesRepID, 0) AS SalesRepID,
         CASE WHEN l.SalesRepID IS NULL THEN 'Unknown' ELSE n.employee_name END AS SalesRepName
  FROM legacy_step2 l LEFT JOIN employee_names n ON n.employee_key = l.SalesRepID
),
rep_sales AS (
  SELECT f.*, e.employee_name, e.job_title
  FROM fact_sales f JOIN dim_employee e ON e.employee_key = f.SalesRepID
  WHERE e.job_title = 'Sales Representative'
)
