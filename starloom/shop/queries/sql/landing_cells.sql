WITH documents AS (
    SELECT 'offices' AS table_name, doc_id, to_json(t) AS fields FROM shop_offices t
    UNION ALL SELECT 'employees', doc_id, to_json(t) FROM shop_employees t
    UNION ALL SELECT 'clients', doc_id, to_json(t) FROM shop_clients t
    UNION ALL SELECT 'payments', doc_id, to_json(t) FROM shop_payments t
    UNION ALL SELECT 'orders', doc_id, to_json(t) FROM shop_orders t
    UNION ALL SELECT 'orderdetails', doc_id, to_json(t) FROM shop_orderdetails t
    UNION ALL SELECT 'products', doc_id, to_json(t) FROM shop_products t
    UNION ALL SELECT 'productlines', doc_id, to_json(t) FROM shop_productlines t
), columns AS (
    SELECT table_name[6:] AS table_name, column_name, ordinal_position::INT AS column_ord,
           CASE data_type WHEN 'BIGINT' THEN 'long' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE starts_with(table_name, 'shop_')
)
SELECT c.*, doc_id, json_extract_string(fields, '$.' || column_name) AS value
FROM columns c LEFT JOIN documents USING (table_name)
