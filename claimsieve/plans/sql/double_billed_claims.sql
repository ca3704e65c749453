SELECT id, lag(id) OVER same_bill AS previous_id, patient_id, amount,
       epoch_us(created_at) - epoch_us(lag(created_at) OVER same_bill) AS gap_micros
FROM claims
WHERE amount > 0 AND created_at IS NOT NULL
WINDOW same_bill AS (PARTITION BY patient_id, amount ORDER BY created_at, id)
QUALIFY gap_micros < 86400000000
