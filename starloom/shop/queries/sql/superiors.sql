-- uses: managers
WITH RECURSIVE chain AS (
    SELECT employee_id, employee_id AS superior_id FROM managers
    UNION
    SELECT c.employee_id, m.manager_id
    FROM chain c JOIN managers m ON m.employee_id = c.superior_id AND m.manager_id IS NOT NULL
)
SELECT * FROM chain
