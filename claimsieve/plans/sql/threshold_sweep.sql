WITH bounds AS (
    SELECT k::DECIMAL(2, 1) AS k,
           (SELECT avg(amount) FROM claims) + k * (SELECT stddev_pop(amount) FROM claims) AS bound
    FROM unnest([0.5, 1, 1.5, 2, 3, 4, 6]) factors (k)
)
SELECT k, bound, count(id) AS flagged_claims, count(DISTINCT patient_id) AS flagged_patients,
       coalesce(sum(amount), 0) AS flagged_amount
FROM bounds LEFT JOIN claims ON amount::DOUBLE > bound
GROUP BY ALL
