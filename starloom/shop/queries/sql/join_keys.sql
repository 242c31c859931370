WITH keys AS (
    SELECT catalog_id, child_table, fk_name, parent_table, string_agg(child_column, ',' ORDER BY key_ord) AS own,
           string_agg(parent_column, ',' ORDER BY key_ord) AS other
    FROM catalog_foreign_keys GROUP BY 1, 2, 3, 4
)
SELECT catalog_id, child_table, fk_name, true AS from_child, child_table AS left_table, parent_table AS right_table,
       own AS left_columns, other AS right_columns
FROM keys
UNION ALL SELECT catalog_id, child_table, fk_name, false, parent_table, child_table, other, own FROM keys
