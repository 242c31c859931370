SELECT row_number() OVER (ORDER BY office_id, phone, address_line_1, address_line_2, city, state, zip_code, country,
                                   territory) AS sk_office, *
FROM (SELECT DISTINCT office_id::VARCHAR AS office_id, phone, address_line_1, address_line_2, city, state, zip_code,
                      country, territory
      FROM shop_offices)
