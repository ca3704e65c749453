-- with: keyed_claims, amount_texts
SELECT id, patient_id, amt, 'true' AS flagged
FROM keyed_claims JOIN amount_texts USING (amount)
WHERE above_bound
