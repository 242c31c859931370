-- uses: related_tables
WITH RECURSIVE connected AS (
    SELECT catalog_id, table_name, table_name AS member FROM catalog_columns WHERE table_role = 'source'
    UNION
    SELECT c.catalog_id, c.table_name, r.neighbour
    FROM connected c JOIN related_tables r ON r.catalog_id = c.catalog_id AND r.table_name = c.member
)
SELECT catalog_id, table_name, min(member) AS component, count(*)::INT AS component_size FROM connected GROUP BY 1, 2
