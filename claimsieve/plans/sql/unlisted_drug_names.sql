-- with: prescriptions
-- A prescribed name is ASCII letters, so one byte can stand for any other listed character.
WITH unlisted AS (
    SELECT rxe_drug, count(*) AS rx_count, count(DISTINCT patient_id) AS patient_count
    FROM prescriptions WHERE NOT is_listed GROUP BY ALL
), listed AS (
    SELECT *, lower(regexp_replace(drug_name, '[^A-Za-z]', '?', 'g')) AS spelling FROM drug_synonyms
)
SELECT unlisted.*, drug_name AS suggestion, levenshtein(lower(rxe_drug), spelling)::INT AS distance
FROM unlisted LEFT JOIN listed ON levenshtein(lower(rxe_drug), spelling) <= 2
QUALIFY row_number() OVER (PARTITION BY rxe_drug ORDER BY distance, idx) = 1
