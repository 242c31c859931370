-- uses: fact_table
SELECT date_trunc('month', t.date)::DATE AS order_month, count(*) AS fact_rows, count(DISTINCT sk_client) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price_one::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM fact_table f JOIN dim_time t ON t.sk_time = f.sk_order_time
GROUP BY 1
