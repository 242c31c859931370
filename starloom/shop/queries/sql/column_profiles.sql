-- uses: landing_cells
SELECT table_name, column_name, column_ord, data_type, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS top_count,
       if(data_type = 'string', max(length(value)), NULL)::INT AS max_length
FROM (SELECT * EXCLUDE (doc_id), count(doc_id) AS n FROM landing_cells GROUP BY ALL)
GROUP BY 1, 2, 3, 4
