-- with: headers, prescriptions
WITH per_message AS (
    SELECT message_id, count(*) AS prescribed, count(*) FILTER (NOT is_listed) AS unlisted
    FROM prescriptions GROUP BY ALL
)
SELECT coalesce(sender, '') AS sender,
       date_trunc('month', timezone('UTC', ts))::DATE AS message_month,
       count(*) AS message_count,
       count(*) FILTER (encode(raw) <> msg_value) AS bad_encoding,
       count(*) FILTER (patient_id IS NULL) AS without_patient,
       count(*) FILTER (patient_id IS NOT NULL AND prescribed IS NULL) AS without_rx,
       coalesce(sum(prescribed), 0)::BIGINT AS rx_count,
       coalesce(sum(unlisted), 0)::BIGINT AS unlisted_rx
FROM headers LEFT JOIN per_message USING (message_id)
GROUP BY ALL
