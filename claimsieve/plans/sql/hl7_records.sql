-- with: prescriptions
SELECT message_id, rxe_no, ts, patient_id, patient_id_internal, rxe_drug,
       nullif(regexp_extract(components[2][2], '\(([A-Za-z]+)\)', 1), '') AS rxe_brand
FROM prescriptions
