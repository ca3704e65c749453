-- with: keyed_claims
SELECT id, patient_id, claim_day, amount, count(*) OVER baseline AS baseline_count,
       avg(amount) OVER baseline + stddev_pop(amount) OVER baseline AS bound
FROM keyed_claims
WHERE claim_day IS NOT NULL
WINDOW baseline AS (
    ORDER BY claim_day RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY amount::DOUBLE - bound > 0.0001
