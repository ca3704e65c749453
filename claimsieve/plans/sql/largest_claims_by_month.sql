-- with: keyed_claims
SELECT id, date_trunc('month', claim_day)::DATE AS claim_month,
       row_number() OVER (PARTITION BY claim_month ORDER BY amount DESC, id)::INT AS place,
       patient_id, amount, above_bound
FROM keyed_claims
QUALIFY place <= 20
