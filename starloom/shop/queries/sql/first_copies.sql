SELECT topic, partition_id, msg_offset, msg_time, count(*) OVER same AS copies, max(msg_offset) OVER same AS last_offset
FROM (SELECT DISTINCT * FROM change_messages WHERE msg_value IS NOT NULL)
WINDOW same AS (PARTITION BY topic, msg_key, msg_value)
QUALIFY row_number() OVER (same ORDER BY msg_offset, partition_id) = 1
