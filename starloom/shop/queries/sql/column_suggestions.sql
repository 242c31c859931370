-- uses: shared_columns
WITH sources AS (SELECT * FROM catalog_columns WHERE table_role = 'source'),
missing AS (
    SELECT * FROM catalog_columns ANTI JOIN sources USING (catalog_id, column_name)
    WHERE table_role = 'dimension' AND NOT starts_with(column_name, 'sk_')
), pairs AS (
    SELECT m.catalog_id, m.schema_name, m.table_name AS target_table, m.column_name, s.table_name AS source_table,
           s.column_name AS source_column, s.table_ord, s.column_ord, lower(m.column_name) AS a, lower(s.column_name) AS b,
           array_to_string(list_distinct(regexp_extract_all(a || b, '[^ -~]')), '') AS wide
    FROM missing m JOIN sources s USING (catalog_id)
)
-- The distance counts bytes, so each non-ASCII character is first swapped for a capital, which lower-cased names lack.
SELECT catalog_id, schema_name, target_table, column_name, source_table, source_column,
       levenshtein(translate(a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), translate(b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT
           AS distance
FROM pairs p LEFT JOIN shared_columns USING (catalog_id, schema_name, target_table, source_table)
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY catalog_id, schema_name, target_table, column_name
                           ORDER BY distance, coalesce(score, 0) DESC, p.table_ord, column_ord) = 1
