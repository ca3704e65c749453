-- with: segments, headers
SELECT message_id, timezone('UTC', ts)::DATE AS message_day, sender, message_type, control_id,
       hl7_version, patient_id, doctor_id,
       (SELECT count(*) FROM segments WHERE message_id = headers.message_id)::INT AS segment_count,
       octet_length(msg_value)::INT AS byte_count
FROM headers
