SELECT t.catalog_id, t.schema_name, t.table_role, t.table_name AS target_table, s.table_name AS source_table,
       s.table_ord, count(*)::INT AS score, string_agg(s.column_name, ',' ORDER BY s.column_name) AS names
FROM catalog_columns t JOIN catalog_columns s ON s.catalog_id = t.catalog_id AND s.column_name = t.column_name
WHERE t.table_role != 'source' AND s.table_role = 'source'
GROUP BY 1, 2, 3, 4, 5, 6
