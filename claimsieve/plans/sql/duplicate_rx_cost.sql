-- with: close_pairs, matched_claims
WITH duplicates AS (SELECT DISTINCT later.rx_place, later.grp FROM close_pairs)
SELECT grp, count(DISTINCT rx_place) AS duplicate_count, count(id) AS billed_claims,
       coalesce(sum(amount), 0) AS billed_amount
FROM duplicates LEFT JOIN matched_claims USING (rx_place, grp)
GROUP BY ALL
