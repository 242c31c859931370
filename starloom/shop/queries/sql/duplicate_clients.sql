WITH RECURSIVE cleaned AS (
    SELECT doc_id, client_id, zip_code, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           lower(trim(client_name, ' ')) AS name
    FROM shop_clients
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM cleaned a JOIN cleaned b USING (client_id)
    UNION SELECT a.doc_id, b.doc_id FROM cleaned a JOIN cleaned b USING (digits) WHERE length(digits) >= 7
    UNION SELECT a.doc_id, b.doc_id FROM cleaned a JOIN cleaned b USING (zip_code, name) WHERE name != ''
), connected AS (
    SELECT doc_id, client_id, doc_id AS member FROM cleaned
    UNION SELECT doc_id, client_id, other FROM connected JOIN links ON one = member
)
SELECT doc_id, client_id, min(member) AS master_doc_id, count(*) AS group_size FROM connected GROUP BY 1, 2
