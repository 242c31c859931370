SELECT c.*, p.check_id, p.payment_date, p.amount, e.employee_id, e.extension, e.email, e.office_id, e.reports_to,
       e.job_name
FROM shop_clients c
LEFT JOIN shop_payments p ON p.client_id = c.client_id
LEFT JOIN shop_employees e ON e.employee_id = c.sales_rep_employee_id
