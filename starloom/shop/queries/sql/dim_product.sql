SELECT row_number() OVER (ORDER BY product_id, product_name, product_line, product_scale, supplier) AS sk_product, *
FROM (SELECT DISTINCT product_id, product_name, product_line, product_scale, supplier FROM shop_products)
