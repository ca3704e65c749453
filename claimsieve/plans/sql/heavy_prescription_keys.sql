-- with: prescriptions
WITH keys (key_kind, key_text) AS (
    SELECT 'patient', patient_id FROM prescriptions
    UNION ALL SELECT 'doctor', doctor_id FROM prescriptions WHERE doctor_id IS NOT NULL
    UNION ALL SELECT 'drug', rxe_drug FROM prescriptions
)
SELECT key_kind, key_text, count(*) AS rx_estimate
FROM keys
GROUP BY ALL
HAVING count(*) >= 0.0015 * (SELECT count(*) FROM prescriptions)
