SELECT p.product_name AS Product, i.location_id AS Location, i.quantity AS CurrentStock
FROM inventory i JOIN dim_product p ON p.product_key = i.product_id
