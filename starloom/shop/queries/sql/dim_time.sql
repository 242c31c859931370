SELECT row_number() OVER (ORDER BY d) AS sk_time, d::DATE AS date, strftime(d, '%Y-%m-%d') AS date_text,
       year(d)::INT AS year, strftime(d, '%Y') AS year_text, quarter(d)::INT AS quarter,
       'Q' || quarter(d) AS quarter_name, month(d)::INT AS month, strftime(d, '%B') AS month_name,
       strftime(d, '%b') AS month_abbr, day(d)::INT AS day_of_month, strftime(d, '%d') AS day_of_month_text,
       weekofyear(d)::INT AS week_of_year, strftime(d, '%V') AS week_of_year_text, (isodow(d) - 1)::INT AS day_of_week,
       strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_abbr
FROM (SELECT unnest(generate_series(least(DATE '2023-01-01', min(order_date)::DATE),
                                    greatest(DATE '2023-12-31', max(order_date)::DATE), INTERVAL 1 DAY)) AS d
      FROM shop_orders)
