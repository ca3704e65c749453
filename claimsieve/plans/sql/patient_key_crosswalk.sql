-- with: keyed_claims, headers
WITH mentions AS (
    SELECT patient_key, patient_id, id FROM keyed_claims
    UNION ALL BY NAME
    SELECT patient_id AS patient_key, message_id FROM headers WHERE patient_id IS NOT NULL
)
SELECT patient_key, max(patient_id) AS patient_id, count(id) AS claim_count,
       count(message_id) AS message_count,
       CASE WHEN claim_count = 0 THEN 'messages' WHEN message_count = 0 THEN 'claims'
            ELSE 'both' END AS seen_in
FROM mentions
GROUP BY patient_key
