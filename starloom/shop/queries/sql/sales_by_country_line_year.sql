-- uses: fact_table
SELECT o.country, p.product_line, t.year, count(*) AS fact_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price_one::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM fact_table f
JOIN dim_office o USING (sk_office)
JOIN dim_product p USING (sk_product)
JOIN dim_time t ON t.sk_time = f.sk_order_time
GROUP BY 1, 2, 3
