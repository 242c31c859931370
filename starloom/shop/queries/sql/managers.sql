SELECT employee_id,
       (SELECT min(m.employee_id) FROM shop_employees m WHERE m.employee_id::VARCHAR = e.reports_to) AS manager_id
FROM shop_employees e
WHERE employee_id IS NOT NULL
QUALIFY doc_id = min(doc_id) OVER (PARTITION BY employee_id)
