-- uses: dim_client, dim_employee, dim_office, dim_product
WITH cells AS (
    SELECT 'dim_client' AS table_name, sk_client AS row_key, name, value
    FROM (UNPIVOT dim_client ON COLUMNS(* EXCLUDE (sk_client, client_id, employee_id, credit_limit)))
    UNION ALL SELECT 'dim_employee', sk_employee, name, value
    FROM (UNPIVOT dim_employee ON COLUMNS(* EXCLUDE (sk_employee, employee_id, report_to)))
    UNION ALL SELECT 'dim_office', sk_office, name, value FROM (UNPIVOT dim_office ON COLUMNS(* EXCLUDE (sk_office)))
    UNION ALL SELECT 'dim_product', sk_product, name, value
    FROM (UNPIVOT dim_product ON COLUMNS(* EXCLUDE (sk_product)))
)
SELECT table_name, name AS column_name, 'too_long' AS rule, row_key, length(value)::INT AS text_length,
       CASE WHEN name IN ('extension', 'office_id', 'product_scale', 'territory') THEN 10
            WHEN name IN ('zip_code', 'product_id') THEN 15
            WHEN name = 'product_name' THEN 70 WHEN name = 'email' THEN 100 ELSE 50 END AS length_limit
FROM cells
WHERE text_length > length_limit
