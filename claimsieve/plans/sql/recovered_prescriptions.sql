-- with: segments, headers, drug_groups
WITH owners AS (
    SELECT patient_id_internal, any_value(patient_id) AS patient_id,
           count(patient_id) AS support_count
    FROM headers
    GROUP BY patient_id_internal
    HAVING count(DISTINCT patient_id) = 1
), recovered AS (
    SELECT message_id, occurrence AS rxe_no, ts, owners.patient_id,
           regexp_extract(components[2][2], '^[A-Za-z]+') AS rxe_drug, patient_id_internal,
           support_count
    FROM headers
    JOIN segments USING (message_id)
    JOIN owners USING (patient_id_internal)
    WHERE headers.patient_id IS NULL AND segment_id = 'RXE' AND rxe_drug <> ''
)
SELECT recovered.*, coalesce(grp, rxe_drug) AS grp
FROM recovered LEFT JOIN drug_groups ON drug_name = rxe_drug
