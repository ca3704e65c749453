-- with: keyed_claims
SELECT patient_id, count(*) AS claim_count, count(*) FILTER (above_bound) AS flagged_count,
       sum(amount) FILTER (above_bound) AS flagged_amount,
       flagged_count / claim_count AS flagged_share,
       first(id ORDER BY amount DESC, id) AS largest_claim_id
FROM keyed_claims
GROUP BY patient_id
HAVING flagged_count > 0
