-- with: segments, headers, drug_groups
-- Prescriptions with their groups. `rx_place` numbers them by time, message and segment.
WITH named AS (
    SELECT *, regexp_extract(components[2][2], '^[A-Za-z]+') AS rxe_drug
    FROM segments
    WHERE segment_id = 'RXE'
)
SELECT message_id, occurrence AS rxe_no, ts, patient_id, patient_id_internal, doctor_id, rxe_drug,
       coalesce(grp, rxe_drug) AS grp, drug_name IS NOT NULL AS is_listed,
       nullif(components[2][1], '') AS drug_code, segment_no, fields, components,
       row_number() OVER (ORDER BY ts, message_id, occurrence) AS rx_place
FROM named
JOIN headers USING (message_id)
LEFT JOIN drug_groups ON drug_name = rxe_drug
WHERE rxe_drug <> '' AND patient_id IS NOT NULL
