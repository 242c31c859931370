-- uses: sales
SELECT client_id, (SELECT max(order_date) FROM sales) - max(order_date) AS recency_days,
       count(DISTINCT order_date) AS order_days, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM sales
GROUP BY client_id
