-- with: prescriptions, close_pairs
WITH marked AS (
    SELECT *, rx_place IN (SELECT later.rx_place FROM close_pairs) AS is_duplicate FROM prescriptions
)
SELECT doctor_id, count(*) AS rx_count, count(*) FILTER (is_duplicate) AS duplicate_count,
       count(DISTINCT patient_id) FILTER (is_duplicate) AS duplicate_patients,
       duplicate_count / rx_count AS duplicate_rate
FROM marked
WHERE doctor_id IS NOT NULL
GROUP BY doctor_id
