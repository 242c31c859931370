-- uses: sales
WITH grid AS (
    SELECT employee_id,
           unnest((SELECT generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)
                   FROM sales))::DATE AS order_month
    FROM (SELECT DISTINCT employee_id FROM sales)
), monthly AS (
    SELECT g.employee_id, order_month, coalesce(sum(amount), 0) AS total
    FROM grid g LEFT JOIN sales s ON s.employee_id = g.employee_id AND date_trunc('month', order_date) = order_month
    GROUP BY 1, 2
)
SELECT employee_id, order_month, total::DOUBLE AS revenue,
       (sum(total) OVER (PARTITION BY employee_id, year(order_month) ORDER BY order_month))::DOUBLE AS year_to_date,
       (lag(total, 12) OVER (PARTITION BY employee_id ORDER BY order_month))::DOUBLE AS year_before
FROM monthly
