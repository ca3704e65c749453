-- with: segments, headers, prescriptions
WITH kinds AS (SELECT message_id, list(segment_id) AS segment_ids FROM segments GROUP BY ALL)
SELECT message_id, record.ts,
       CASE WHEN record.msg_value IS NULL THEN 'tombstone'
            WHEN segment_ids IS NULL THEN 'no_segments'
            WHEN NOT list_contains(segment_ids, 'PID') THEN 'no_pid'
            WHEN patient_id IS NULL THEN 'no_patient'
            WHEN NOT list_contains(segment_ids, 'RXE') THEN 'no_rxe'
            ELSE 'no_drug' END AS reason,
       message_type, raw
FROM hl7_messages record
LEFT JOIN headers USING (message_id)
LEFT JOIN kinds USING (message_id)
WHERE message_id NOT IN (SELECT message_id FROM prescriptions)
