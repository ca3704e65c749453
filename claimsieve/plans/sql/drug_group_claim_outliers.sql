-- with: matched_claims
SELECT id, patient_id, grp, amount, count(*) OVER same_group AS group_claims,
       avg(amount) OVER same_group + stddev_pop(amount) OVER same_group AS bound
FROM matched_claims
WHERE grp IS NOT NULL
WINDOW same_group AS (PARTITION BY grp)
QUALIFY amount::DOUBLE - bound > 0.0001
