-- with: headers
WITH identities AS (
    SELECT patient_id, count(*) AS messages, min(ts) AS since
    FROM headers
    WHERE patient_id IS NOT NULL AND family_name IS NOT NULL AND given_name IS NOT NULL
      AND birth_text IS NOT NULL
    GROUP BY patient_id, family_name, given_name, birth_text
)
SELECT patient_id, count(*) AS identity_count, sum(messages)::BIGINT AS message_count,
       max(messages) AS main_count, list(since ORDER BY since)[2] AS first_conflict_ts
FROM identities
GROUP BY patient_id
HAVING identity_count > 1
