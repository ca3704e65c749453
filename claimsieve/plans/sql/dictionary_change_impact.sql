-- with: regrouped_prescriptions
WITH old_cases AS (
    SELECT patient_id, old_grp AS grp, list(DISTINCT rxe_drug ORDER BY rxe_drug) AS old_names
    FROM regrouped_prescriptions GROUP BY ALL HAVING len(old_names) > 1
), new_cases AS (
    SELECT patient_id, new_grp AS grp, list(DISTINCT rxe_drug ORDER BY rxe_drug) AS new_names
    FROM regrouped_prescriptions GROUP BY ALL HAVING len(new_names) > 1
)
SELECT patient_id, grp, coalesce(old_names, []) AS old_drugs, coalesce(new_names, []) AS new_drugs,
       CASE WHEN old_names IS NULL THEN 'opened' WHEN new_names IS NULL THEN 'closed'
            ELSE 'altered' END AS effect
FROM old_cases FULL JOIN new_cases USING (patient_id, grp)
WHERE old_names IS DISTINCT FROM new_names
