-- with: prescriptions
-- Prescriptions with their groups before and after the pending dictionary edits.
WITH edits AS (
    SELECT drug_name, if(change_kind = 'put', grp, drug_name) AS edited_grp
    FROM synonym_changes
    WHERE drug_name IS NOT NULL
      AND (change_kind = 'drop' OR change_kind = 'put' AND grp IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY drug_name ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT message_id, rxe_no, patient_id, rxe_drug, grp AS old_grp, coalesce(edited_grp, grp) AS new_grp
FROM prescriptions
LEFT JOIN edits ON drug_name = rxe_drug
