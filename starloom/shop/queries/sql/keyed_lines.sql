-- uses: fact_extract, dim_client, dim_employee, dim_office, dim_product, dim_time
SELECT x.*,
       (SELECT min(sk_client) FROM dim_client d WHERE d.client_id = x.client_id) AS sk_client,
       (SELECT min(sk_product) FROM dim_product d WHERE d.product_id = x.product_id) AS sk_product,
       (SELECT min(sk_employee) FROM dim_employee d WHERE d.employee_id = x.employee_id) AS sk_employee,
       (SELECT min(sk_office) FROM dim_office d WHERE d.office_id = x.office_id::VARCHAR) AS sk_office,
       (SELECT min(sk_time) FROM dim_time d WHERE d.date = x.order_date) AS sk_order_time
FROM fact_extract x
