-- with: keyed_claims, matched_claims, prescriptions
WITH billed AS (
    SELECT doctor_id, keyed_claims.amount, above_bound, avg(above_bound::INT) OVER () AS rate
    FROM matched_claims JOIN keyed_claims USING (id) JOIN prescriptions USING (rx_place)
    WHERE doctor_id IS NOT NULL
)
SELECT doctor_id, count(*) AS claim_count, count(*) FILTER (above_bound) AS flagged_count,
       coalesce(sum(amount) FILTER (above_bound), 0) AS flagged_amount,
       claim_count * rate AS expected_flagged,
       (flagged_count - expected_flagged) / nullif(sqrt(expected_flagged * (1 - rate)), 0) AS z_score
FROM billed
GROUP BY doctor_id, rate
