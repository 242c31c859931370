-- uses: keyed_lines
SELECT sk_client, sk_product, sk_employee, sk_office, sk_order_time, price_one, quantity
FROM keyed_lines
WHERE sk_client + sk_product + sk_employee + sk_office + sk_order_time IS NOT NULL
