-- uses: sales
SELECT year, quarter, product_line, (row_number() OVER (line ORDER BY total DESC, product_id))::INT AS place, product_id,
       total::DOUBLE AS revenue, total::DOUBLE / nullif(sum(total) OVER line, 0)::DOUBLE AS share
FROM (SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, product_line, product_id,
             coalesce(sum(amount), 0) AS total
      FROM sales GROUP BY 1, 2, 3, 4)
WINDOW line AS (PARTITION BY year, quarter, product_line)
QUALIFY place <= 5
