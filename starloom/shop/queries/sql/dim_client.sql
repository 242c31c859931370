SELECT row_number() OVER (ORDER BY client_id, client_name, first_name, last_name, phone, address_line_1, address_line_2,
                                   city, state, zip_code, country, credit_limit, check_id) AS sk_client, *
FROM (SELECT DISTINCT c.client_id, client_name, first_name, last_name, phone, address_line_1, address_line_2, city,
                      state, zip_code, country, NULL::BIGINT AS employee_id, credit_limit, check_id
      FROM shop_clients c LEFT JOIN shop_payments p ON c.client_id = p.client_id)
