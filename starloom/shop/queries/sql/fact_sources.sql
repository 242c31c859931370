-- uses: shared_columns
SELECT catalog_id, schema_name, target_table AS fact_table, first(s.source_table ORDER BY table_ord) AS source_table,
       first(names ORDER BY table_ord) AS measures, count(score)::INT AS candidates,
       first(s.source_table ORDER BY score DESC, table_ord) AS best_table
FROM (SELECT DISTINCT catalog_id, schema_name, table_name AS target_table FROM catalog_columns WHERE table_role = 'fact')
LEFT JOIN shared_columns s USING (catalog_id, schema_name, target_table)
GROUP BY 1, 2, 3
