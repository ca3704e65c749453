-- Claims with their patient key and UTC day, and with the overall bound.
SELECT *, printf('%07d', patient_id) AS patient_key,
       timezone('UTC', created_at)::DATE AS claim_day,
       amount::DOUBLE > (SELECT avg(amount) + stddev_pop(amount) FROM claims) AS above_bound
FROM claims
