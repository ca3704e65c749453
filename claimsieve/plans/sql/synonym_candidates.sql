-- with: prescriptions
WITH usual_codes AS (
    SELECT rxe_drug, drug_code, count(*) AS rx_count
    FROM prescriptions WHERE NOT is_listed AND drug_code IS NOT NULL
    GROUP BY rxe_drug, drug_code
    QUALIFY row_number() OVER (PARTITION BY rxe_drug ORDER BY rx_count DESC, drug_code) = 1
), usual_groups AS (
    SELECT drug_code, grp AS proposed_grp, count(*) AS support_count
    FROM prescriptions WHERE is_listed
    GROUP BY drug_code, grp
    QUALIFY row_number() OVER (PARTITION BY drug_code ORDER BY support_count DESC, grp) = 1
)
SELECT rxe_drug, drug_code, proposed_grp, rx_count, support_count
FROM usual_codes JOIN usual_groups USING (drug_code)
