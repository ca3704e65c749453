-- with: prescriptions
-- Only listed names made of ASCII letters can equal a prescribed one.
WITH lowered AS (
    SELECT lower(drug_name) AS spelling, arg_min(grp, idx) AS lowered_grp
    FROM drug_synonyms WHERE regexp_full_match(drug_name, '[A-Za-z]+') GROUP BY ALL
)
SELECT patient_id, coalesce(lowered_grp, lower(rxe_drug)) AS grp,
       list(DISTINCT lower(rxe_drug) ORDER BY lower(rxe_drug)) AS drugs, count(*) AS rx_count,
       count(DISTINCT lower(rxe_drug)) FILTER (is_listed) < 2 AS missed_by_exact
FROM prescriptions LEFT JOIN lowered ON spelling = lower(rxe_drug)
GROUP BY 1, 2
HAVING len(drugs) > 1
