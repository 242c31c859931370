-- uses: keyed_lines
SELECT order_id, client_id, order_date, product_id, price_one, quantity,
       concat_ws(',', if(sk_client IS NULL, 'client', NULL), if(sk_employee IS NULL, 'employee', NULL),
                 if(sk_office IS NULL, 'office', NULL), if(sk_product IS NULL, 'product', NULL),
                 if(sk_order_time IS NULL, 'time', NULL)) AS missing_keys
FROM keyed_lines
WHERE sk_client + sk_product + sk_employee + sk_office + sk_order_time IS NULL
