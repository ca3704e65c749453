SELECT id, patient_id, amount, count(*) OVER history AS history_count,
       avg(amount) OVER history + stddev_pop(amount) OVER history AS bound
FROM claims
WHERE created_at IS NOT NULL
WINDOW history AS (
    PARTITION BY patient_id ORDER BY epoch_us(created_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 5 AND amount::DOUBLE - bound > 0.0001
