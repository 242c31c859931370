-- uses: sales, dim_office
SELECT ['all', 'territory', 'country', 'office'][depth + 1] AS geo_level, if(depth >= 1, o.territory, NULL) AS territory,
       if(depth >= 2, o.country, NULL) AS country, if(depth >= 3, s.office_id, NULL) AS office_id,
       if(yearly, year(order_date), NULL)::INT AS year, count(DISTINCT client_id) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (SELECT *, unnest([true, false]) AS yearly FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM sales)) s
JOIN (SELECT * FROM dim_office QUALIFY sk_office = min(sk_office) OVER (PARTITION BY office_id)) o
    ON o.office_id = s.office_id::VARCHAR
GROUP BY 1, 2, 3, 4, 5
