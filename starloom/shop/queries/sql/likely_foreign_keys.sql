-- uses: landing_cells
WITH cells AS (
    SELECT *, count(*) OVER whole AS filled, count(DISTINCT value) OVER whole AS different
    FROM landing_cells
    WHERE value IS NOT NULL AND column_name != 'doc_id' AND data_type IN ('long', 'string')
    WINDOW whole AS (PARTITION BY table_name, column_name)
), parents AS (
    SELECT DISTINCT table_name, column_name, data_type, value FROM cells WHERE 10 * different >= 8 * filled
)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
       p.column_name AS parent_column, c.filled AS child_rows, count(*) AS matched_rows, count(*) / c.filled AS coverage,
       c.column_name = p.column_name AS same_name
FROM cells c JOIN parents p ON p.data_type = c.data_type AND p.value = c.value AND p.table_name != c.table_name
GROUP BY 1, 2, 3, 4, 5
HAVING 10 * count(*) >= 9 * c.filled
