SELECT c.catalog_id, c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
       EXISTS (SELECT 1 FROM catalog_foreign_keys k
               WHERE k.catalog_id = c.catalog_id AND k.key_ord = 1 AND k.child_table = c.table_name
                 AND k.child_column = c.column_name AND k.parent_table = p.table_name) AS declared
FROM catalog_columns c
JOIN catalog_columns p ON p.catalog_id = c.catalog_id AND p.data_type = c.data_type AND p.table_name != c.table_name
WHERE c.table_role = 'source' AND c.column_ord > 1 AND p.table_role = 'source' AND p.column_ord = 1
  AND (c.catalog_id % 5 = 0 OR c.catalog_id NOT IN (SELECT catalog_id FROM catalog_foreign_keys))
