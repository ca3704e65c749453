-- with: keyed_claims
SELECT id, claim_day, patient_id, amount,
       avg(amount) OVER same_day + stddev_pop(amount) OVER same_day AS bound
FROM keyed_claims
WINDOW same_day AS (PARTITION BY claim_day)
QUALIFY amount::DOUBLE - bound > 0.0001
