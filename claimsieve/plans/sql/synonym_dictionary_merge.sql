-- with: regrouped_prescriptions
SELECT * EXCLUDE (patient_id) FROM regrouped_prescriptions WHERE old_grp <> new_grp
