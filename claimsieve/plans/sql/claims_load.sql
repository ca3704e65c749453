SELECT * FROM claims
UNION ALL
SELECT claim_id, patient_id, amount, sent_at
FROM claim_submissions
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND amount IS NOT NULL
  AND claim_id NOT IN (SELECT id FROM claims)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY submission_id) = 1
