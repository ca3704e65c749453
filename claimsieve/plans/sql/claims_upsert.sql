WITH winners AS (
    SELECT claim_id AS id, patient_id, amount, min(sent_at) OVER (PARTITION BY claim_id) AS first_sent
    FROM claim_submissions
    WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY sent_at DESC, submission_id DESC) = 1
)
SELECT coalesce(claims.id, winners.id) AS id,
       coalesce(winners.patient_id, claims.patient_id) AS patient_id,
       coalesce(winners.amount, claims.amount) AS amount,
       if(claims.id IS NULL, first_sent, claims.created_at) AS created_at,
       CASE WHEN claims.id IS NULL THEN 'inserted'
            WHEN winners.patient_id <> claims.patient_id THEN 'updated'
            WHEN winners.amount <> claims.amount THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM claims FULL JOIN winners ON claims.id = winners.id
