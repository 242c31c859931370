-- uses: superiors, sales
SELECT superior_id AS employee_id, count(*) AS team_size,
       coalesce(sum(own) FILTER (WHERE s.employee_id = superior_id), 0)::DOUBLE AS own_revenue,
       coalesce(sum(own), 0)::DOUBLE AS team_revenue
FROM superiors s
LEFT JOIN (SELECT employee_id, sum(amount) AS own FROM sales GROUP BY 1) r ON r.employee_id = s.employee_id
GROUP BY 1
