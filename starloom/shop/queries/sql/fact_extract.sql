SELECT l.order_id, o.client_id, o.order_date::DATE AS order_date, l.product_id, l.price_one, l.quantity,
       e.employee_id, f.office_id
FROM shop_orderdetails l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN shop_clients c ON c.client_id = o.client_id
JOIN shop_employees e ON e.employee_id = c.sales_rep_employee_id
JOIN shop_offices f ON f.office_id = e.office_id
