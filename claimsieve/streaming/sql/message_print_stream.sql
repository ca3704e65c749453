SELECT topic, partition_no, count(*) AS read_count, max(message_id) AS last_message_id
FROM hl7_messages GROUP BY ALL
