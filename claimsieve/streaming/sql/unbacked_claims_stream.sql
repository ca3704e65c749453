-- with: keyed_claims, prescriptions
SELECT id, patient_id, amount, created_at
FROM keyed_claims
WHERE created_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM prescriptions rx
    WHERE rx.patient_id = patient_key AND abs(epoch_us(ts) - epoch_us(created_at)) < 3600000000
)
