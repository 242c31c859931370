-- uses: sales
SELECT product_line, period, count(*) AS sale_count, count(DISTINCT client_id) AS buyers
FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period FROM sales)
GROUP BY 1, 2
