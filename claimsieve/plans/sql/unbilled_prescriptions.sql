-- with: keyed_claims, prescriptions
SELECT ts, message_id, rxe_no, patient_id, grp, rxe_drug
FROM prescriptions rx
WHERE NOT EXISTS (
    SELECT 1 FROM keyed_claims
    WHERE patient_key = rx.patient_id AND created_at >= ts AND created_at < ts + INTERVAL 1 HOUR
)
