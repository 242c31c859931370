-- uses: fact_table
SELECT 'fact_table' AS table_name, 'orderdetails' AS sources, count(*) AS row_count, NULL::BIGINT AS natural_keys,
       NULL::BIGINT AS used_keys, NULL::BIGINT AS fact_key_sum
FROM fact_table
UNION ALL
SELECT 'dim_client', 'clients,orders,payments', (SELECT count(*) FROM dim_client),
       (SELECT count(DISTINCT client_id) FROM dim_client), count(DISTINCT sk_client),
       coalesce(sum(sk_client), 0)::BIGINT
FROM fact_table
UNION ALL
SELECT 'dim_employee', 'employees', (SELECT count(*) FROM dim_employee),
       (SELECT count(DISTINCT employee_id) FROM dim_employee), count(DISTINCT sk_employee),
       coalesce(sum(sk_employee), 0)::BIGINT
FROM fact_table
UNION ALL
SELECT 'dim_office', 'offices', (SELECT count(*) FROM dim_office), (SELECT count(DISTINCT office_id) FROM dim_office),
       count(DISTINCT sk_office), coalesce(sum(sk_office), 0)::BIGINT
FROM fact_table
UNION ALL
SELECT 'dim_product', 'products,productlines', (SELECT count(*) FROM dim_product),
       (SELECT count(DISTINCT product_id) FROM dim_product), count(DISTINCT sk_product),
       coalesce(sum(sk_product), 0)::BIGINT
FROM fact_table
UNION ALL
SELECT 'dim_time', NULL, (SELECT count(*) FROM dim_time), (SELECT count(*) FROM dim_time),
       count(DISTINCT sk_order_time), coalesce(sum(sk_order_time), 0)::BIGINT
FROM fact_table
