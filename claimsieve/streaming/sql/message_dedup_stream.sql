SELECT min(message_id) AS message_id, ts, count(*) AS copy_count
FROM hl7_messages
WHERE msg_value IS NOT NULL
GROUP BY ts, msg_value
