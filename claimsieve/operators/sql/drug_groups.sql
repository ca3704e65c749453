-- Each listed name with the group of its first row.
SELECT drug_name, arg_min(grp, idx) AS grp FROM drug_synonyms GROUP BY ALL
