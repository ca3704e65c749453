-- with: keyed_claims, duplicate_rx_report
WITH findings AS (
    SELECT patient_key, amount FROM keyed_claims WHERE above_bound
    UNION ALL BY NAME
    SELECT patient_id AS patient_key, grp FROM duplicate_rx_report
), cases AS (
    SELECT patient_key, count(amount) AS flagged_claims, coalesce(sum(amount), 0) AS flagged_amount,
           count(grp) AS duplicate_groups,
           (flagged_claims > 0)::INT + (duplicate_groups > 0)::INT AS rules_hit
    FROM findings GROUP BY patient_key
)
SELECT *, row_number() OVER (
    ORDER BY rules_hit DESC, flagged_amount DESC, duplicate_groups DESC, patient_key
) AS place
FROM cases
