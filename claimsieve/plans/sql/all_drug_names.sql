-- with: drug_groups, prescriptions
SELECT drug_name, grp,
       (SELECT list(grp ORDER BY grp) FROM drug_synonyms WHERE drug_name = listed.drug_name)
           AS all_groups,
       (SELECT count(*) FROM prescriptions WHERE rxe_drug = listed.drug_name) AS rx_count
FROM drug_groups listed
