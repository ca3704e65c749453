-- with: amount_texts
SELECT DISTINCT submission_id, claim_id, patient_id, amt, 'true' AS flagged
FROM claim_submissions JOIN amount_texts USING (amount)
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL
  AND amount::DOUBLE > (SELECT avg(amount) + stddev_pop(amount) FROM claims)
