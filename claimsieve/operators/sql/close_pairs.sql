-- with: prescriptions
-- Each two prescriptions of a patient and group with different names, less than an hour apart.
WITH rx AS (
    SELECT message_id, rxe_no, ts, patient_id, doctor_id, rxe_drug, grp, rx_place FROM prescriptions
)
SELECT earlier, later
FROM rx earlier
JOIN rx later ON earlier.patient_id = later.patient_id AND earlier.grp = later.grp
WHERE earlier.rx_place < later.rx_place
  AND earlier.rxe_drug <> later.rxe_drug
  AND later.ts < earlier.ts + INTERVAL 1 HOUR
