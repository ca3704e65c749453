SELECT topic, partition_no, timezone('UTC', ts)::DATE AS record_day, count(*) AS record_count,
       count(*) - count(msg_value) AS tombstone_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS byte_count,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM hl7_messages
GROUP BY ALL
