-- uses: fact_extract, dim_product
SELECT x.*, p.product_line, quantity * price_one::DECIMAL(18, 2) AS amount
FROM fact_extract x
JOIN (SELECT * FROM dim_product QUALIFY sk_product = min(sk_product) OVER (PARTITION BY product_id)) p
    ON p.product_id = x.product_id
WHERE order_date IS NOT NULL
