-- uses: shared_columns
SELECT catalog_id, schema_name, target_table, source_table, score, names AS shared_columns,
       (rank() OVER (PARTITION BY catalog_id, schema_name, target_table ORDER BY score DESC))::INT AS score_rank
FROM shared_columns
WHERE table_role = 'dimension'
