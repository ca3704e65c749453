-- with: prescriptions, persons
SELECT master_id, grp, list(DISTINCT patient_id ORDER BY patient_id) AS patient_ids,
       list(DISTINCT rxe_drug ORDER BY rxe_drug) AS drugs, count(*) AS rx_count
FROM prescriptions JOIN persons USING (patient_id)
GROUP BY ALL
HAVING len(patient_ids) > 1 AND len(drugs) > 1
