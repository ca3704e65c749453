-- with: prescriptions
SELECT message_id, rxe_no, ts, patient_id, rxe_drug FROM prescriptions
