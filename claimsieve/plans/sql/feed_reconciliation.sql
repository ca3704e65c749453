-- with: keyed_claims, headers, prescriptions
WITH entries AS (
    SELECT patient_key, claim_day AS feed_day, amount FROM keyed_claims WHERE claim_day IS NOT NULL
    UNION ALL
    SELECT patient_id, timezone('UTC', min(ts))::DATE, NULL
    FROM headers
    WHERE message_id IN (SELECT message_id FROM prescriptions)
    GROUP BY patient_id, msg_value
)
SELECT patient_key, feed_day, count(amount) AS claim_count,
       count(*) - count(amount) AS message_count, coalesce(sum(amount), 0) AS claim_amount
FROM entries
GROUP BY ALL
HAVING claim_count <> message_count
