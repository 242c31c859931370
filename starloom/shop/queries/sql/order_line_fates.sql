SELECT l.doc_id, count(f.doc_id) AS extracted,
       count(f.doc_id) FILTER (WHERE order_date IS NOT NULL AND p.product_id IS NOT NULL) AS loaded,
       CASE WHEN loaded = 1 THEN 'loaded' WHEN loaded > 1 THEN 'multiplied'
            WHEN count(o.doc_id) = 0 THEN 'no_order' WHEN count(c.doc_id) = 0 THEN 'no_client'
            WHEN count(e.doc_id) = 0 THEN 'no_sales_rep' WHEN extracted = 0 THEN 'no_office'
            WHEN count(f.doc_id) FILTER (WHERE order_date IS NOT NULL) = 0 THEN 'no_date' ELSE 'no_product' END AS fate
FROM shop_orderdetails l
LEFT JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN shop_clients c ON c.client_id = o.client_id
LEFT JOIN shop_employees e ON e.employee_id = c.sales_rep_employee_id
LEFT JOIN shop_offices f ON f.office_id = e.office_id
LEFT JOIN (SELECT DISTINCT product_id FROM shop_products) p ON p.product_id = l.product_id
GROUP BY 1
