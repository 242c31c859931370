-- uses: join_keys
SELECT catalog_id, left_table AS table_name, right_table AS neighbour, count_if(from_child)::INT AS keys_out,
       count_if(NOT from_child)::INT AS keys_in
FROM join_keys
WHERE left_table != right_table
GROUP BY 1, 2, 3
