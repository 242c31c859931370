-- uses: superiors
SELECT e.employee_id, e.manager_id, min(s.superior_id) FILTER (WHERE m.manager_id IS NULL) AS root_id,
       if(bool_or(m.manager_id IS NULL), count(*) - 1, NULL)::INT AS depth,
       coalesce(bool_or(m.manager_id = e.employee_id), false) AS in_cycle
FROM managers e JOIN superiors s ON s.employee_id = e.employee_id JOIN managers m ON m.employee_id = s.superior_id
GROUP BY 1, 2
