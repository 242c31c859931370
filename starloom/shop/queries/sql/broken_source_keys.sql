-- uses: landing_cells
WITH natural_keys AS (
    SELECT * FROM landing_cells
    WHERE table_name || '.' || column_name IN (
        'offices.office_id', 'employees.employee_id', 'clients.client_id', 'payments.check_id', 'orders.order_id',
        'products.product_id', 'productlines.product_line')
), foreign_keys AS (
    SELECT *, replace(column_name, 'sales_rep_', '') AS target FROM landing_cells
    WHERE value IS NOT NULL AND table_name || '.' || column_name IN (
        'orderdetails.order_id', 'orderdetails.product_id', 'products.product_line', 'orders.client_id',
        'payments.client_id', 'employees.office_id', 'clients.sales_rep_employee_id')
)
SELECT table_name, doc_id, column_name, if(value IS NULL, 'null_key', 'repeated_key') AS rule, value AS key_value
FROM natural_keys
QUALIFY value IS NULL OR count(*) OVER (PARTITION BY table_name, value) > 1
UNION ALL
SELECT f.table_name, f.doc_id, f.column_name, 'dangling', f.value
FROM foreign_keys f ANTI JOIN natural_keys k ON k.column_name = f.target AND k.value = f.value
